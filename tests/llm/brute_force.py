"""Brute-force reference implementations of the exact (non-approximate) parts of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pattern_secrets(text: str | None) -> str:
    """Return the secret spans detected by regex alone, as comma-separated ``kind:start:end`` entries."""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ia){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    """Return the distinct shingles of ``width`` words. A shorter, non-blank text yields a single shingle."""
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    members_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if members_by_node[left] is not members_by_node[right]:
            members_by_node[left] |= members_by_node[right]
            members_by_node.update(
                dict.fromkeys(members_by_node[right], members_by_node[left])
            )
    return {node: min(members) for node, members in members_by_node.items()}


def near_duplicate_components(
    texts: Mapping[int, str | None], width: int, percent: int
) -> dict[int, int]:
    """Compute connected components over all pairs with a Jaccard similarity of at least ``percent`` percent."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: frozenset, right: frozenset) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 0 < percent * max_size <= 100 * min_size and 100 * len(
            left & right
        ) >= percent * len(left | right)

    return components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )


def contamination(
    texts: Iterable[str | None], items: Iterable[tuple[object, str | None]]
) -> list[tuple]:
    """Return each text's word count, number of words covered by benchmark n-grams, and sorted matching item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tuple(tokens[i : i + 10])].add(str(item_id))
    widths = set(map(len, ngram_index))

    def summarize_matches(tokens: list[str]) -> tuple:
        ngrams = [
            (i, tuple(tokens[i : i + width]))
            for width in widths
            for i in range(len(tokens) - width + 1)
        ]
        matches = [(i, ngram) for i, ngram in ngrams if ngram in ngram_index]
        covered_positions = {
            i + offset for i, ngram in matches for offset in range(len(ngram))
        }
        return (
            len(tokens),
            len(covered_positions),
            sorted({item_id for _, ngram in matches for item_id in ngram_index[ngram]}),
        )

    return [summarize_matches(tokenize(text)) for text in texts]


class SuffixTree:
    """Dictionary-based probabilistic suffix tree. The empty string is both the start and end token."""

    def __init__(
        self, texts: Iterable[str | None], max_context: int = 4, min_count: int = 3
    ):
        self.max_context = max_context
        self.counts = Counter(
            ngram
            for text in texts
            for ngrams in self._phrases(text)
            for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = self.tokens + 0.5 * (len(unigram_counts) + 1)
        counts_by_context = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                counts_by_context[ngram[:-1]][ngram[-1]] = count
        self.states: dict[tuple[str, ...], dict[str, float]] = {}
        for context in sorted(counts_by_context, key=len):
            context_count, next_counts = (
                self.counts[context],
                counts_by_context[context],
            )
            expected = [
                context_count * self.probability(context[1:], word)
                for word in next_counts
            ]
            bins = [
                *zip(next_counts.values(), expected),
                (
                    context_count - sum(next_counts.values()),
                    context_count - sum(expected),
                ),
            ]
            gain = sum(
                count * math.log(count / expected_count)
                for count, expected_count in bins
                if count
            )
            if gain > 0.5 * math.log(self.total) * len(next_counts):
                self.states[context] = {
                    word: (count - 0.75) / context_count
                    for word, count in next_counts.items()
                }

    def probability(self, context: tuple[str, ...], word: str) -> float:
        """Return the smoothed probability of ``word`` given ``context``."""
        if not context:
            return (self.counts[word,] + 0.5) / self.total
        discounted_probs = self.states.get(context, {})
        return discounted_probs.get(word, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(context[1:], word)

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the total and in-vocabulary token counts, and the unigram and full-tree log10 probabilities."""
        longest_ngrams = [ngrams[-1] for ngrams in self._phrases(text)]
        return (
            len(longest_ngrams),
            sum(ngram[-1:] in self.counts for ngram in longest_ngrams),
            sum(
                math.log10(self.probability((), ngram[-1])) for ngram in longest_ngrams
            ),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in longest_ngrams
            ),
        )

    def _phrases(self, text: str | None) -> list[list[tuple[str, ...]]]:
        tokens = ("", *words(lower(text)), "")
        context_lengths = range(self.max_context + 1)
        return [
            [tokens[i - length : i + 1] for length in context_lengths if length <= i]
            for i in range(1, len(tokens))
        ]
