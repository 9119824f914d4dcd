"""Tests for URL filtering. All hostnames are fictional."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from costlake.llm.queries import URL_POLICY
from costlake.llm.url_rules import (
    MiningConfig,
    classify_urls,
    mine_rules,
    generate_weak_labels,
)
from tests.building import make_df, settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    collect_sorted_by_id,
    with_clashing_columns,
)

LABELS_SCHEMA = "url string, blocked boolean"
MINING_CONFIG = MiningConfig(min_support=0.05, min_confidence=0.95)


def generate_labelled_urls(
    seed: int, count: int
) -> list[tuple[str, frozenset[str], bool]]:
    """Generate (url, tokens, blocked) tuples. A URL is blocked if it has 'casino', or both 'free' and 'spins'."""
    rng = Random(seed)

    def generate_example(index: int) -> tuple:
        host = rng.choice(["free", "news", "shop", "wiki", "casino"])
        path = rng.choice(["spins", "help", "blog"])
        tld = rng.choice(["test", "invalid"])
        tokens = frozenset({f"host:{host}", f"host:{tld}", f"path:{path}"})
        return (
            f"http://{host}.{tld}/{path}/{index}",
            tokens,
            host == "casino" or (host, path) == ("free", "spins"),
        )

    return [generate_example(index) for index in range(count)]


def pages(spark, urls: list[str | None]):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string", list(enumerate(urls)))
    )


@pytest.fixture(scope="module")
def rules(spark):
    rows = [(url, blocked) for url, _, blocked in generate_labelled_urls(1, 600)]
    return mine_rules(
        make_df(
            spark,
            LABELS_SCHEMA,
            [*rows, *rows[:1] * 300, (None, True), ("http://news.test", None)],
        ),
        MINING_CONFIG,
    )


def test_mined_rules_match_brute_force_minimal_rules(rules):
    url_counts, blocked_counts = Counter(), Counter()
    for _, tokens, blocked in generate_labelled_urls(1, 600):
        for itemset in (
            frozenset(subset)
            for size in range(4)
            for subset in combinations(tokens, size)
        ):
            url_counts[itemset] += 1
            blocked_counts[itemset] += blocked
    total_blocked = blocked_counts[frozenset()]
    candidates = {
        rule
        for rule in url_counts
        if blocked_counts[rule] >= 0.05 * total_blocked
        and blocked_counts[rule] >= 0.95 * url_counts[rule]
    }
    expected = {
        rule: (blocked_counts[rule] / total_blocked, 1.0)
        for rule in candidates
        if not any(other < rule for other in candidates)
    }
    assert {
        frozenset(row.tokens): (row.support, row.confidence) for row in rules.collect()
    } == expected
    assert expected.keys() == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:spins"}),
    }


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST_SETTINGS])
def test_classifies_held_out_urls_correctly(spark, rules, changed):
    held_out = generate_labelled_urls(2, 200)
    with settings(spark, changed):
        verdicts_df = classify_urls(
            pages(spark, [f"{url.upper()}?new=1#casino" for url, *_ in held_out]),
            [],
            rules,
        )
        assert collect_sorted_by_id(verdicts_df, "verdict") == [
            "block" if blocked else "allow" for *_, blocked in held_out
        ]


def test_longest_policy_match_overrides_shorter_and_mined_rules(spark, rules):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/a\nb://c": ("net", "/a\nb://c", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "http://casino.org/fr": ("casino.org", "/fr", None, "block"),
        "casino.example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, list(cases))
    verdicts_df = classify_urls(pages_df.union(pages_df), URL_POLICY, rules).drop(
        "mined_rule", "confidence"
    )
    assert_rows_equal(
        verdicts_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())] * 2,
    )


@pytest.mark.parametrize(
    ("weak", "changed"), [(("x", "y"), {}), (("x", "y", "z"), NO_BROADCAST_SETTINGS)]
)
def test_mines_rule_from_individually_weak_tokens_in_long_urls(spark, weak, changed):
    strong_tokens = tuple("abcdefgh")
    paths = [(strong_tokens + weak, True)] * 2 + [(weak, True), (strong_tokens, True)]
    for subset in combinations(weak, len(weak) - 1):
        paths += [(strong_tokens + subset, False), *[(subset, False)] * 10]
    rows = [
        (f"http://site.test/{'/'.join(path)}/{n}", blocked)
        for n, (path, blocked) in enumerate(paths)
    ]
    with settings(spark, changed):
        assert_rows_equal(
            mine_rules(make_df(spark, LABELS_SCHEMA, rows)),
            [([f"path:{token}" for token in weak], 0.75, 1.0)],
        )


def test_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(f"part{index}" for index in range(300))
    urls = [
        f"http://{host}.test/{long_path}/{index}"
        for host in ("poker", "news")
        for index in range(20)
    ]
    rules = mine_rules(
        generate_weak_labels(pages(spark, [*urls, None]), URL_POLICY, ["poker"])
    )
    assert_rows_equal(rules, [(["host:poker"], 1.0, 1.0)])


@pytest.mark.parametrize(
    "labels", [[], [("http://a.test", False), ("http://b.test", True)]]
)
def test_too_few_blocked_urls_produce_no_rules(spark, labels):
    rules = mine_rules(make_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_by_id(
        classify_urls(pages(spark, ["http://b.test"]), [], rules), "verdict"
    ) == ["allow"]
    assert classify_urls(pages(spark, []), URL_POLICY, rules).isEmpty()
