"""URL filtering based on an explicit policy, with a fallback to association rules mined from labelled URLs.

FP-growth finds frequent itemsets of tokens among blocked URLs. Itemsets that meet the support and confidence thresholds
become rules, which are matched against URLs through an inverted index from tokens to rules. Only built-in Spark
functions and MLlib are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from costlake.llm.columns import url_host, url_path
from costlake.llm.joins import SaltedGroups, lookup_join, salted_join
from costlake.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class PolicyRule:
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for turning itemsets of at most ``max_tokens`` tokens into rules.

    A rule must match at least ``min_count`` blocked URLs and a ``min_support`` fraction of all blocked URLs, and at
    least a ``min_confidence`` fraction of the URLs it matches must be blocked. FP-growth enumerates itemsets of every
    size, so it only runs on URLs with at most ``basket_tokens`` frequent tokens; itemsets in longer URLs are counted
    level-wise. This split does not affect the resulting rules.
    """

    min_count: int = 3
    min_support: float = 0.005
    min_confidence: float = 0.98
    max_tokens: int = 3
    basket_tokens: int = 8


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase host, path and query tokens, prefixed by URL component. Numbers are excluded."""

    def tokenize(component: str, text: Column) -> Column:
        tokens = F.filter(
            split(lower(text), r"[^\p{L}\p{N}]+"), lambda token: token.rlike(r"\p{L}")
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*+\??([^#]*)", 1)
    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def match_policy(url: Column, policy: Sequence[PolicyRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties go to the earlier rule."""
    dotted_host = concat(lit("."), url_host(url))
    path = url_path(url)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(policy, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def generate_weak_labels(
    pages: DataFrame, policy: Sequence[PolicyRule], host_terms: Sequence[str]
) -> DataFrame:
    """Label unreviewed URLs as ``blocked`` if the policy blocks them or a host token is in ``host_terms``."""
    url = col("url")
    has_term = exists(
        url_tokens(url),
        lambda token: token.isin([f"host:{term}" for term in host_terms]),
    )
    return pages.select(
        "url",
        (has_term | match_policy(url, policy)["verdict"].eqNullSafe(BLOCK)).alias(
            "blocked"
        ),
    )


def mine_rules(labels: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules from ``url`` and ``blocked``, returning ``tokens`` (rarest first), ``support`` and ``confidence``.

    URLs are deduplicated and count as blocked if any of their labels is. Null URLs and labels are ignored. A rule is
    pruned if a subset of its tokens is already a rule. The result is empty if there are too few blocked URLs.
    """
    url_labels = (
        labels.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = materialize(url_labels.withColumn("url_tokens", url_tokens(col("url"))))
    blocked_count = urls.filter("blocked").count()
    min_hits = max(config.min_count, config.min_support * blocked_count)

    token_groups = SaltedGroups(
        urls.select("url", "blocked", explode("url_tokens").alias("token")),
        ["token"],
        "url",
    )
    tokens = materialize(
        token_groups.aggregate(hits=count_if("blocked"), uses=count("*")).filter(
            col("hits") >= min_hits
        )
    )
    by_url = (
        token_groups.attach(tokens)
        .groupBy("url", "blocked")
        .agg(_collect_tokens_rarest_first().alias("url_tokens"))
    )
    baskets = materialize(
        by_url.drop("url").withColumn(
            "is_long", size("url_tokens") > config.basket_tokens
        )
    )

    # Numbers are not tokens, so most URLs of a site share the same basket, which only needs to be matched once.
    count_exprs = count_if("blocked").alias("hits"), count("*").alias("uses")
    basket_counts = materialize(
        baskets.groupBy("url_tokens", "is_long").agg(*count_exprs)
    )
    # A frequent itemset either occurs in a long blocked URL or is frequent among the short ones alone.
    short_url_itemsets = _mine_frequent_itemsets(
        baskets.filter("blocked AND NOT is_long"), tokens, min_hits, config
    )
    candidates = short_url_itemsets.union(
        _grow_itemsets(basket_counts, tokens, min_hits, config)
    ).distinct()

    by_itemset = _match_rules(basket_counts, candidates).groupBy("tokens")
    itemset_counts = by_itemset.agg(
        F.sum("hits").alias("hits"), F.sum("uses").alias("uses")
    )
    scored = itemset_counts.filter(col("hits") >= min_hits).select(
        "tokens",
        (col("hits") / blocked_count).alias("support"),
        (col("hits") / col("uses")).alias("confidence"),
    )
    rules = materialize(scored.filter(col("confidence") >= config.min_confidence))
    subset_matches = _match_rules(
        rules.select(col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter(size("tokens") < size("url_tokens")).select(
        col("url_tokens").alias("tokens")
    )
    return materialize(rules.join(redundant, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, policy: Sequence[PolicyRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, policy ``rule``, ``verdict`` and best mined rule.

    Policy rules take precedence. Otherwise a URL is blocked if it matches a rule from ``mine_rules``. The mined rule
    with the highest confidence is reported, with ties broken by support. A URL that is null or has no ``://`` gets an
    empty host and path, and is allowed.
    """
    url = col("url")
    matched = _match_rules(
        pages.select("url", url_tokens(url).alias("url_tokens")),
        mined_rules,
        spread_by="url",
    )
    best_matches = matched.groupBy("url").agg(
        F.max(struct("confidence", "support", "tokens")).alias("mined")
    )
    joined = salted_join(
        pages.select("page_id", "url"),
        best_matches,
        ["url"],
        spread_by="page_id",
        how="left",
    )
    policy_match = match_policy(url, policy)
    return joined.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        policy_match["rule"].alias("rule"),
        coalesce(
            policy_match["verdict"], when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        col("mined.confidence").alias("confidence"),
    )


def _mine_frequent_itemsets(
    blocked: DataFrame, tokens: DataFrame, min_hits: float, config: MiningConfig
) -> DataFrame:
    baskets = blocked.select(col("url_tokens").alias("items"))
    basket_count = baskets.count()
    if basket_count < max(min_hits, 1):
        return baskets.select(col("items").alias("tokens")).limit(0)
    # Subtract 0.5 so that rounding cannot exclude an itemset with exactly the minimum count.
    itemsets = (
        FPGrowth(minSupport=max(min_hits - 0.5, 0) / basket_count)
        .fit(baskets)
        .freqItemsets
    )
    exploded = itemsets.filter(size("items") <= config.max_tokens).select(
        "items", explode("items").alias("token")
    )
    with_counts = exploded.join(tokens.select("token", "uses"), "token")
    return (
        with_counts.groupBy("items")
        .agg(_collect_tokens_rarest_first().alias("tokens"))
        .drop("items")
    )


def _grow_itemsets(
    basket_counts: DataFrame, tokens: DataFrame, min_hits: float, config: MiningConfig
) -> DataFrame:
    """Find single-token rules, then mine long blocked URLs level-wise, appending a more frequent token at each level.

    An itemset is not extended if it is already a rule or if its last token excluded no URL, because any resulting rule
    would be a superset of a shorter one.
    """
    is_rule = col("hits") / col("uses") >= config.min_confidence
    last_position = array_position("url_tokens", element_at("tokens", -1)).cast("int")
    remaining_tokens = F.slice("url_tokens", last_position + 1, size("url_tokens"))
    itemsets = tokens.select(array("token").alias("tokens"), "hits", "uses")
    rules = itemsets.filter(is_rule).select("tokens")
    if basket_counts.filter("is_long AND hits > 0").isEmpty():
        return rules
    for _ in range(config.max_tokens - 1):
        prefixes = itemsets.filter(~is_rule).select(
            "tokens", col("uses").alias("stem_uses")
        )
        extended = _match_rules(basket_counts, prefixes).withColumn(
            "added", explode(remaining_tokens)
        )
        itemset_counts = extended.groupBy(
            array_append("tokens", col("added")).alias("tokens"), "stem_uses"
        ).agg(
            F.sum("hits").alias("hits"),
            F.sum("uses").alias("uses"),
            expr("any(is_long AND hits > 0) AS in_long"),
        )
        itemsets = materialize(
            itemset_counts.filter(col("hits") >= min_hits).filter(
                "in_long AND uses < stem_uses"
            )
        )
        rules = rules.union(itemsets.filter(is_rule).select("tokens"))
    return rules


def _collect_tokens_rarest_first() -> Column:
    return sort_array(collect_list(struct("uses", "token")))["token"]


def _match_rules(
    urls: DataFrame, rules: DataFrame, spread_by: str = "url_tokens"
) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``url_tokens``.

    Each rule is indexed only by its rarest token, so it matches a URL at most once and common tokens have short
    posting lists. The index is broadcast only if its measured size is small.
    """
    index = rules.withColumn("token", col("tokens")[0])
    probes = urls.withColumn("token", explode_outer("url_tokens"))
    candidates = lookup_join(probes, index, ["token"], spread_by, how="inner")
    return candidates.filter(size(array_except("tokens", "url_tokens")) == 0)
