"""Allow or block URLs using a curated rule list and association rules mined from labelled URLs.

*Listed* rules have the columns ``host, path, verdict`` and match a host and its subdomains by path
prefix. *Mined* rules have the columns ``tokens, verdict, confidence, support`` and match URLs that
contain all their tokens. Both are matched with equi-joins, so either table can be large.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.columns import null_to_empty, pack_columns, unpack_columns
from footfall.operators.joins import join_lookup
from footfall.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds and performance settings for association rule mining.

    A rule has at most ``max_length`` tokens. It must hold for at least a ``min_support`` fraction
    and ``min_count`` of the labelled URLs, with a confidence of at least ``min_confidence``.

    FP-growth enumerates itemsets of every length, so URLs with more than ``tree_depth`` frequent
    tokens use a level-wise search instead. This affects performance only, not the resulting rules.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9
    max_length: int = 4
    tree_depth: int = 12


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct letter or digit sequences, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize(group: int, prefix: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(host, path, verdict)`` tuples. Use a file for long lists."""
    structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    array_type = "ARRAY<STRUCT<host: STRING, path: STRING, verdict: STRING>>"
    return spark.range(0, 1, numPartitions=1).select(F.inline(structs.cast(array_type)))


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for each distinct URL that matches a listed rule.

    The longest match (host plus path) takes precedence, and ties go to the blocking rule. Rules
    with a null host or an unknown verdict are ignored. A rule without a path matches every path.
    """
    rules = stage(
        listed_rules.filter(
            F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
        )
        .select(
            url_host(F.concat(F.lit("://"), "host")), null_to_empty("path"), "verdict"
        )
        .toDF("domain", "prefix", "verdict")
    )
    # Include the path prefix in the join key, once per distinct prefix length, to avoid a cross
    # product of each host's rules and URLs.
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    max_labels = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    n_labels = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    domains = (
        pages.select("url", url_host("url").alias("host"))
        .withColumn("n_labels", F.explode(n_labels))
        .select("url", F.expr("substring_index(host, '.', -n_labels)").alias("domain"))
    )
    prefixes = join_lookup(domains, stage(prefix_lengths), ["domain"]).select(
        "url", "domain", F.left(url_path("url"), "length").alias("prefix")
    )
    rule = F.concat("domain", "prefix")
    return (
        join_lookup(prefixes, rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules that predict ``verdict`` from ``url`` tokens, using FP-growth.

    A rule is pruned if removing one token gives a rule that is at least as confident. Tokens are
    sorted by ascending frequency, and those present in every labelled URL are excluded. Rows with
    an unknown verdict are ignored, duplicate rows are all counted, and empty input gives no rules.
    Confidence and support are exact.
    """
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    urls = stage(valid_df.select(url_tokens("url").alias("basket"), "verdict"))
    n_urls = max(urls.count(), 1)
    min_count = max(config.min_count, math.ceil(config.min_support * n_urls))

    frequent_tokens = _frequent_tokens(urls, min_count, n_urls - 1)
    baskets = stage(
        urls.withColumn("basket", F.array_intersect(frequent_tokens, "basket"))
    )
    count_exprs = (
        F.count_if(F.col("verdict") == name).alias(name) for name in (ALLOW, BLOCK)
    )
    basket_counts = stage(baskets.groupBy("basket").agg(*count_exprs))

    is_wide = F.size("basket") > config.tree_depth
    antecedents = _fp_growth(baskets.filter(~is_wide), min_count, config)
    candidates = reduce(
        DataFrame.union,
        _generate_itemsets_by_length(
            basket_counts.filter(is_wide), basket_counts, min_count, config.max_length
        ),
        antecedents.select(
            F.array_intersect(frequent_tokens, "tokens").alias("tokens")
        ),
    )
    rules = (
        _add_support_counts(candidates.distinct(), basket_counts)
        .unpivot(["tokens", "n"], [ALLOW, BLOCK], "verdict", "n_right")
        .withColumn("confidence", F.col("n_right") / F.col("n"))
        .filter(
            (F.col("n_right") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
        .select(
            "tokens",
            "verdict",
            "confidence",
            (F.col("n_right") / n_urls).alias("support"),
        )
    )
    return stage(_drop_redundant_rules(stage(rules)))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and matching rule for each row's ``url``.

    A listed ``rule`` takes precedence. Otherwise the ``mined_rule`` with the highest ``confidence``
    applies, with ties going to higher support and then to the blocking rule. Unmatched URLs get
    ``default``. If ``mined_rules`` is omitted, rules are mined from URLs that match a listed rule.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved.
    """
    listed_matches = stage(apply_listed_rules(pages, listed_rules))
    mined_matches = stage(
        _apply_mined_rules(
            pages, mine_rules(listed_matches) if mined_rules is None else mined_rules
        )
    )
    joined_df = join_lookup(
        pack_columns(pages, url=F.col("url")), listed_matches, ["url"], "left"
    )
    fallback_rule = F.when(F.col("rule").isNull(), F.col("guess"))
    return unpack_columns(
        join_lookup(joined_df, mined_matches, ["url"], "left"),
        host=url_host("url"),
        path=url_path("url"),
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", fallback_rule["verdict"], F.lit(default)),
        mined_rule=F.array_join(fallback_rule["tokens"], " "),
        confidence=fallback_rule["confidence"],
    )


def _apply_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the highest-ranked matching rule for each distinct URL."""
    rule = F.struct("confidence", "support", "verdict", "tokens")
    urls = pages.select("url", url_tokens("url").alias("basket"))
    matches = _match_rules_to_baskets(
        urls, mined_rules.select("tokens", rule.alias("rule"))
    )
    return matches.groupBy("url").agg(F.max("rule").alias("guess"))


def _match_rules_to_baskets(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose ``tokens`` it contains, keyed on the rarest token."""
    index = stage(rules.withColumn("token", F.get("tokens", 0)))
    pairs = join_lookup(
        baskets.withColumn("token", F.explode("basket")), index, ["token"]
    )
    return pairs.filter(F.size(F.array_except("tokens", "basket")) == 0).drop("token")


def _frequent_tokens(urls: DataFrame, min_count: int, max_count: int) -> Column:
    """Return a literal array of tokens found in ``min_count`` to ``max_count`` URLs, rarest first.

    Its size is bounded by the mean number of tokens per URL divided by the minimum support.
    """
    counts = urls.select(F.explode("basket").alias("token")).groupBy("token").count()
    rows = (
        counts.filter(F.col("count").between(min_count, max_count))
        .select("count", "token")
        .collect()
    )
    return F.split(F.lit(" ".join(token for _, token in sorted(rows))), " ")


def _fp_growth(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Return the antecedent ``tokens`` of rules that meet the support and confidence thresholds."""
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    estimator = FPGrowth(minSupport=min_support, minConfidence=config.min_confidence)
    model = estimator.fit(
        baskets.select(F.concat("basket", F.array("verdict")).alias("items"))
    )
    return (
        model.associationRules.filter(F.col("consequent")[0].isin(ALLOW, BLOCK))
        .select(F.col("antecedent").alias("tokens"))
        .filter(F.size("tokens") <= config.max_length)
    )


def _generate_itemsets_by_length(
    wide_baskets: DataFrame, basket_counts: DataFrame, min_count: int, max_length: int
) -> Iterator[DataFrame]:
    """Yield candidate ``tokens`` itemsets from ``wide_baskets``, one DataFrame per length.

    An itemset is not extended if it is infrequent, matches the same URLs as one of its subsets or
    has a single verdict, because every superset would be infrequent or redundant.
    """
    items = wide_baskets.select(F.explode("basket").alias("token")).distinct()
    candidates = items.select(
        F.array("token").alias("tokens"), F.lit(math.inf).alias("n_of_parts")
    )
    last_position = F.array_position("basket", F.element_at("tokens", -1)).cast("int")
    remaining_tokens = F.slice("basket", last_position + 1, F.size("basket"))
    for _ in range(max_length):
        if (candidates := stage(candidates)).isEmpty():
            return
        frequent = _add_support_counts(candidates, basket_counts).filter(
            F.greatest(ALLOW, BLOCK) >= min_count
        )
        itemsets = stage(frequent.filter("n < n_of_parts"))
        yield itemsets.select("tokens")

        mixed_itemsets = itemsets.filter(F.least(ALLOW, BLOCK) > 0).select(
            "tokens", "n"
        )
        candidates = (
            _match_rules_to_baskets(wide_baskets, mixed_itemsets)
            .withColumn("token", F.explode(remaining_tokens))
            .select(F.array_append("tokens", F.col("token")).alias("tokens"))
            .distinct()
            .withColumn("fewer", F.explode(_leave_one_out_subsets()))
            .join(mixed_itemsets.toDF("fewer", "n"), "fewer")
            .groupBy("tokens")
            .agg(F.min("n").alias("n_of_parts"), F.count("*").alias("n_parts"))
            .filter(F.col("n_parts") == F.size("tokens"))
            .drop("n_parts")
        )


def _add_support_counts(itemsets: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Add the number of URLs containing each itemset, per verdict and in total (``n``)."""
    return (
        _match_rules_to_baskets(basket_counts, itemsets)
        .groupBy(*itemsets.columns)
        .agg(*(F.sum(name).alias(name) for name in (ALLOW, BLOCK)))
        .withColumn("n", F.col(ALLOW) + F.col(BLOCK))
    )


def _leave_one_out_subsets() -> Column:
    return F.transform("tokens", lambda token: F.array_remove("tokens", token))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_rules = rules.select(
        F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("reached")
    )
    redundant_rules = (
        rules.withColumn("fewer", F.explode(_leave_one_out_subsets()))
        .join(subset_rules, ["fewer", "verdict"])
        .filter(F.col("reached") >= F.col("confidence"))
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))
