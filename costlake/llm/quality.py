"""Quality filtering: reject documents whose character or common-word distribution does not match a language.

Menus, keyword lists, all-caps text and symbol noise each differ from prose in one of two histograms: character classes,
or frequencies of the language's most common words. Both are compared with reference distributions by Jensen-Shannon
distance. Only built-in Spark functions are used, and scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from costlake.functions.binding import let
from costlake.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    nested_literal,
    null_to_empty,
)
from costlake.operators.relational import with_column_evaluated_once
from costlake.sources.folders import materialize, scratch_scope

# Whitespace and lowercase or caseless letters, which make up most prose.
PLAIN_CHARACTERS = r"[\p{Ll}\x20\x09-\x0D\p{Lo}\p{Lm}\p{M}]+"
# The other character classes: uppercase, digits, sentence punctuation, exclamation and question marks, markup symbols.
MARKED_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}",
    "!?",
    "#*$%&|<>",
)
COMMON_WORD_CHARS = 4
MIN_COMMON_WORD_SHARE = 0.002
REPEAT_WINDOW = 8

_REFERENCES_TYPE = "array<struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. ``word_shares`` has an extra entry for all words not in ``words``."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance between a histogram and its reference, adjusted for sample size.

    A histogram with fewer than ``min_length`` items is too small to assess and always passes. For larger ones, sampling
    noise adds a divergence that shrinks with length, so the squared limit is ``distance**2 + noise / length``.
    """

    distance: float
    noise: float
    min_length: int

    def allows(self, distance: Column, length: Column) -> Column:
        """Return whether ``distance`` is within the threshold for a histogram of ``length`` items."""
        limit = sqrt(self.distance**2 + self.noise / greatest(length, lit(1)))
        return (length < self.min_length) | (distance <= limit)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document under ``min_words`` or over ``max_repeat_percent`` fails in any language."""

    min_words: int = 20
    max_repeat_percent: int = 30
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.17, noise=18.0, min_length=100
    )
    common_words: DistanceThreshold = DistanceThreshold(
        distance=0.17, noise=6.0, min_length=50
    )


def learn_references(
    documents: DataFrame, n_common_words: int = 16, min_documents: int = 5
) -> list[LanguageReference]:
    """Learn a reference for each ``lang`` from all documents, ordered by descending text count.

    Each distinct text has equal weight regardless of length or duplicates, and character classes use the median, so
    references are robust to low-quality documents. Languages with fewer than ``min_documents`` texts are skipped.
    """
    with scratch_scope():
        profiles = materialize(_distinct_profiles(documents))
        class_indices = range(len(MARKED_CLASSES) + 3)
        medians = array(*(F.median(col("class_shares")[i]) for i in class_indices))
        language_stats = profiles.groupBy("lang").agg(
            F.count("*").alias("texts"), medians.alias("medians")
        )
        eligible_languages = language_stats.filter(
            col("texts") >= min_documents
        ).collect()
        word_shares = _common_word_shares(
            profiles, {row.lang: row.texts for row in eligible_languages}
        )

    def build_reference(lang: str, medians: list[float]) -> LanguageReference:
        ranked_words = sorted(
            word_shares.get(lang, {}).items(), key=lambda entry: (-entry[1], entry[0])
        )
        top_words = dict(ranked_words[:n_common_words])
        class_shares = [median / (sum(medians) or 1) for median in medians]
        return LanguageReference(
            lang,
            class_shares,
            list(top_words),
            [*top_words.values(), max(1 - sum(top_words.values()), 0)],
        )

    return [
        build_reference(row.lang, row.medians)
        for row in sorted(eligible_languages, key=lambda row: (-row.texts, row.lang))
    ]


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, two distances, ``base_failed`` (too short or repetitive) and ``kept``.

    A document is compared with the reference for its ``lang``, falling back to all others if that is null or does not
    match, so a wrong label alone never rejects it. If its language has no reference, the common-word check is skipped;
    with no references at all, only ``base_failed`` applies. A null or empty text has no words and fails.
    """
    assessed = with_column_evaluated_once(
        documents.select("doc_id", "text", "lang"),
        "quality",
        _build_assessment(references, rules),
    )
    return assessed.select("doc_id", "quality.*")


def filter_by_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    rows = documents.select(struct("*").alias("row"), "text", "lang")
    return (
        with_column_evaluated_once(
            rows, "kept", _build_assessment(references, rules)["kept"]
        )
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the distance (0 to 1) between a histogram of ``total`` items and a distribution; null if it is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        counts,
        shares,
        lambda count, share: kl_term(count / total, share)
        + kl_term(share, count / total),
    )
    return when(total > 0, sqrt(greatest(_array_sum(terms, "double") / 2, lit(0.0))))


def _distinct_profiles(documents: DataFrame) -> DataFrame:
    text = col("text")
    labelled_texts = documents.select("lang", "text").filter(
        col("lang").isNotNull() & text.rlike(WORD_PATTERN)
    )
    profiles = with_column_evaluated_once(
        labelled_texts,
        "profile",
        let(_words(text), lambda words: _profile_text(text, words)),
    )
    profile = col("profile")
    # Rounding bounds the number of distinct values that the median aggregation holds in memory.
    shares = transform(
        profile["classes"], lambda count: F.round(count / profile["n_chars"], 4)
    )
    return profiles.select(
        "lang",
        xxhash64(text).alias("text_hash"),
        "profile.n_words",
        shares.alias("class_shares"),
        concat_ws(" ", profile["short_words"]).alias("short_words"),
    ).distinct()


def _common_word_shares(
    profiles: DataFrame, text_counts: dict[str, int]
) -> dict[str, dict[str, float]]:
    """Return the mean relative frequency of each common word, by language.

    A language's frequencies sum to at most 1, so ``MIN_COMMON_WORD_SHARE`` bounds the number of rows collected.
    """
    occurrences = profiles.select(
        "lang", "n_words", explode(split("short_words", " ")).alias("word")
    )
    mean_share = F.sum(1 / col("n_words")) / try_element_at(
        nested_literal(text_counts, "map<string, long>"), col("lang")
    )
    word_shares = occurrences.groupBy("lang", "word").agg(
        F.round(mean_share, 6).alias("share")
    )
    common_words = word_shares.filter(
        (col("share") >= MIN_COMMON_WORD_SHARE) & col("word").rlike(r"^[\p{L}\p{M}]+$")
    )
    shares_by_lang: dict[str, dict[str, float]] = {}
    for lang, word, share in common_words.collect():
        shares_by_lang.setdefault(lang, {})[word] = share
    return shares_by_lang


def _build_assessment(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        return struct(
            _profile_text(text, words).alias("profile"),
            _count_repeated_words(words).alias("repeated"),
        )

    def build_result(profile: Column, n_repeated: Column, match: Column) -> Column:
        n_words = profile["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        return struct(
            n_words.alias("n_words"),
            (profile["n_chars"] - profile["classes"][0]).alias("word_chars"),
            element_at(profile["classes"], -1).alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            n_repeated.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & ~coalesce(match["rejects"], lit(False))).alias("kept"),
            *(
                match[name].alias(name)
                for name in ("reference_lang", "char_distance", "word_distance")
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        match = _best_match(metrics["profile"], references, rules)
        return let(
            match,
            lambda best_match: build_result(
                metrics["profile"], metrics["repeated"], best_match
            ),
        )

    return let(let(_words(text), compute_metrics), apply_rules)


def _best_match(
    profile: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    lang = col("lang")
    reference_array = nested_literal(
        [asdict(reference) for reference in references], _REFERENCES_TYPE
    )
    should_check_words = lang.isNull() | lang.isin(
        [reference.lang for reference in references]
    )

    def compute_distances(reference: Column) -> Column:
        n_words = profile["n_words"]
        occurrences = _count_occurrences(reference["words"], profile["short_words"])
        counts = let(
            occurrences,
            lambda common_counts: concat(
                common_counts, array(n_words - _array_sum(common_counts))
            ),
        )
        return struct(
            jensen_shannon_distance(
                profile["classes"], profile["n_chars"], reference["class_shares"]
            ).alias("chars"),
            jensen_shannon_distance(counts, n_words, reference["word_shares"]).alias(
                "words"
            ),
        )

    def check_thresholds(reference: Column, distances: Column) -> Column:
        chars_pass = rules.characters.allows(distances["chars"], profile["n_chars"])
        words_pass = ~should_check_words | rules.common_words.allows(
            distances["words"], profile["n_words"]
        )
        return struct(
            (~(chars_pass & words_pass)).alias("rejects"),
            distances["words"].alias("word_distance"),
            distances["chars"].alias("char_distance"),
            reference["lang"].alias("reference_lang"),
        )

    def select_best(candidates: Column) -> Column:
        return array_min(
            transform(
                candidates,
                lambda ref: let(
                    compute_distances(ref),
                    lambda distances: check_thresholds(ref, distances),
                ),
            )
        )

    lang_match = select_best(
        F.filter(reference_array, lambda reference: reference["lang"] == lang)
    )
    return let(
        lang_match,
        lambda match: when(~match["rejects"], match).otherwise(
            select_best(reference_array)
        ),
    )


def _profile_text(text: Column, words: Column) -> Column:
    """Return word and character counts, the character class histogram and the words short enough to be common.

    The histogram is ordered: whitespace, plain letters, unclassified characters, then ``MARKED_CLASSES``.
    """

    def count_classes(lengths: Column, marked: Column) -> Column:
        marked_counts = array(
            *(
                F.length(regexp_replace(marked, f"[^{char_class}]+", ""))
                for char_class in MARKED_CLASSES
            )
        )
        n_spaces = lengths[0] - lengths[1]
        n_plain = lengths[1] - F.length(marked)
        return let(
            marked_counts,
            lambda counts: concat(
                array(n_spaces, n_plain, F.length(marked) - _array_sum(counts)), counts
            ),
        )

    def build_profile(lengths: Column) -> Column:
        # The cheap ASCII pattern strips most of the text first, leaving little for the slower Unicode pattern.
        marked_chars = regexp_replace(
            regexp_replace(text, "[a-z ]+", ""), PLAIN_CHARACTERS, ""
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            lengths[0].cast("long").alias("n_chars"),
            let(marked_chars, lambda marked: count_classes(lengths, marked)).alias(
                "classes"
            ),
            F.filter(words, lambda word: F.length(word) <= COMMON_WORD_CHARS).alias(
                "short_words"
            ),
        )

    return let(array(F.length(text), F.length(concat_ws("", words))), build_profile)


def _count_occurrences(vocabulary: Column, words: Column) -> Column:
    """Count each ``vocabulary`` word in ``words``. Compares hashes, which is faster than comparing strings."""

    def count_matches(hashes: Column) -> Column:
        return transform(
            vocabulary,
            lambda word: size(hashes) - size(array_remove(hashes, xxhash64(word))),
        )

    return let(transform(words, lambda word: xxhash64(word)), count_matches)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""

    def merge_ngrams(hashes: Column, width: int) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, width + 1, size(hashes)),
            lambda a, b: xxhash64(a, b),
        )

    def is_duplicate(sorted_ngrams: Column, ngram: Column, i: Column) -> Column:
        return (get(sorted_ngrams, i - 1)["hash"] == ngram["hash"]) | (
            get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        duplicates = let(
            sorted_ngrams,
            lambda entries: F.filter(
                entries, lambda ngram, i: is_duplicate(entries, ngram, i)
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, let(sort_array(duplicates["start"]), count_covered_words)
        ).otherwise(0)

    # Doubling the n-gram width (2, 4, then 8 words) takes three hash steps per word instead of eight.
    ngrams = words
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        ngrams = let(ngrams, lambda hashes: merge_ngrams(hashes, 2**step))
    full_ngrams = F.slice(ngrams, 1, size(words) - REPEAT_WINDOW + 1)
    return when(size(words) > REPEAT_WINDOW, let(full_ngrams, count_repeats)).otherwise(
        0
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def _array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
