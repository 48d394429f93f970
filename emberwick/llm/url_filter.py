"""URL classification using explicit host and path rules, and association rules mined from labelled URLs.

Everything runs in the JVM, using DataFrame functions and Spark's FP-growth.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwick.llm.columns import (
    ascii_lower,
    columns_except,
    row_key,
    unique_column_name,
    text_or_empty,
)
from emberwick.operators.skew import explode_ranges, split_ranges
from emberwick.workspace import store

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct lowercase alphanumeric tokens, prefixed by component, e.g. ``host:casino``.

    The full host is also a token, e.g. ``site:192.0.2.7``, because its individual tokens do not identify it uniquely.
    """

    def tokenize(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group)),
            F.lit(_TOKEN_PATTERN),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    site = F.array_remove(F.array(F.concat(F.lit("site:"), url_host(url))), "site:")
    return F.array_distinct(
        F.concat(
            tokenize("host:", 1), tokenize("path:", 2), tokenize("query:", 3), site
        )
    )


@dataclass(frozen=True)
class ListedRule:
    """An allowlist or blocklist entry that matches a host and its subdomains, with ``path`` as a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class MiningParams:
    """Thresholds and limits for association rule mining.

    A rule's tokens and verdict must co-occur in at least a ``min_support`` fraction of the labelled URLs and in at
    least ``min_count`` of them, and its confidence must be at least ``min_confidence``. Rule length is unlimited.

    FP-growth enumerates every subset of a frequent itemset, however large, so URLs with more than ``tree_tokens``
    frequent tokens are mined level-wise instead. This threshold only selects the algorithm and never changes the rules.

    Long URLs with noisy labels can produce an intractable number of frequent itemsets. Rather than drop any, mining
    raises :class:`TooManyItemsetsError` before a step that would check over ``max_sets_per_url`` per URL on average.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    tree_tokens: int = 12
    max_sets_per_url: int = 2**15


class TooManyItemsetsError(ValueError):
    """Raised when the labelled URLs have more frequent itemsets than :class:`MiningParams` allows."""


class MinedRules(NamedTuple):
    """Materialized ``rules`` over representative tokens, and ``leaders``, which maps each ``token`` to its ``leader``.

    Tokens that occur in exactly the same labelled URLs are equivalent and share one representative (the leader), so a
    rule applies to any of them.
    """

    rules: DataFrame
    leaders: DataFrame


def _match_rules(
    urls: DataFrame, rules: DataFrame, leaders: DataFrame | None = None
) -> DataFrame:
    """Join each URL to the rules whose ``antecedent`` is a subset of its ``tokens``, mapped to ``leaders`` if given.

    Tokens that appear in no rule are dropped first, so URL length does not matter. The join key is each rule's
    rarest token, so very common tokens produce few candidate matches.
    """
    group_cols = [name for name in urls.columns if name != "tokens"]
    rule_tokens = rules.select(F.explode("antecedent").alias("leader")).distinct()
    token_lookup = store(
        rule_tokens.withColumn("token", F.col("leader"))
        if leaders is None
        else rule_tokens.join(leaders, "leader")
    )
    postings = urls.select(*group_cols, F.explode_outer("tokens").alias("token")).join(
        token_lookup, "token"
    )
    pruned_urls = postings.groupBy(*group_cols).agg(
        F.collect_set("leader").alias("tokens")
    )
    candidates = pruned_urls.withColumn("rarest", F.explode("tokens")).join(
        rules, "rarest"
    )
    return candidates.filter(F.size(F.array_except("antecedent", "tokens")) == 0)


def _find_frequent_tokens(postings: DataFrame, min_count: int) -> DataFrame:
    """Return each ``token`` found in at least ``min_count`` URLs, with its URL count (``urls``) and its ``leader``.

    Tokens that occur in exactly the same URLs yield the same rules, so only the first in sort order is mined.
    """
    url_set_hash = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(salt), "key")).alias(f"lane{salt}")
            for salt in (0, 1)
        ]
    )
    token_counts = postings.groupBy("token").agg(
        F.sum("copies").alias("urls"), url_set_hash.alias("holders")
    )
    frequent_tokens = token_counts.filter(F.col("urls") >= min_count)
    leaders = frequent_tokens.groupBy("holders").agg(F.min("token").alias("leader"))
    return frequent_tokens.join(leaders, "holders").drop("holders")


def _evaluate_candidate_rules(
    examples: DataFrame, itemsets: DataFrame, min_count: int, max_trials: int
) -> DataFrame:
    """Compute each itemset's verdict, support and confidence on all examples, dropping support below ``min_count``."""
    blocked = F.sum("blocked")
    allowed = F.sum("allowed")
    itemsets = store(itemsets)
    num_itemsets, num_trials = itemsets.agg(
        F.count("*"), F.zeroifnull(F.sum("trials"))
    ).first()
    if num_trials > max_trials:
        raise TooManyItemsetsError(
            f"{num_itemsets} sets of tokens need {num_trials} trials on the labelled URLs, and {max_trials} are allowed; "
            "raise min_support, min_count or max_sets_per_url"
        )
    rules = (
        _match_rules(examples, itemsets.drop("trials"))
        .groupBy("antecedent", "rarest")
        .agg(
            F.when(blocked >= allowed, BLOCK).otherwise(ALLOW).alias("verdict"),
            F.greatest(blocked, allowed).alias("support"),
            (F.greatest(blocked, allowed) / (blocked + allowed)).alias("confidence"),
        )
    )
    return rules.filter(F.col("support") >= min_count)


def _itemsets_to_antecedents(itemsets: DataFrame) -> DataFrame:
    """Convert ``items`` to a sorted ``antecedent``, its ``rarest`` token, and that token's URL count (``trials``)."""
    rarest = F.array_min("items")
    antecedents = itemsets.select(
        F.sort_array("items.token"), rarest["token"], rarest["urls"]
    )
    return antecedents.toDF("antecedent", "rarest", "trials")


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find the itemsets that occur in at least ``min_count`` of the given URLs.

    FP-growth does not support weights, so baskets are replicated across many tasks. Replication is capped at
    ``min_count`` because further copies cannot change which itemsets are frequent.
    """
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    ranges = split_ranges(
        baskets, F.lit(1), F.least("copies", F.lit(min_count))
    ).repartition(num_partitions, "key", "run_first")
    baskets = store(explode_ranges(ranges, "copy").select("items"))
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    return _itemsets_to_antecedents(
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )


def _filter_more_specific_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Keep the rules for which removing any one token gives a rule in ``parent_rules`` that matches more URLs."""
    subsets = F.transform(
        "antecedent", lambda token: F.array_remove("antecedent", token)
    )
    stats = F.struct("support", "confidence")
    parent_stats = parent_rules.select(
        F.col("antecedent").alias("part"), stats.alias("counts")
    )
    more_specific = (
        rules.withColumn("part", F.explode(subsets))
        .join(parent_stats, "part")
        .filter(stats != F.col("counts"))
    )
    return (
        more_specific.groupBy(*rules.columns)
        .count()
        .filter(F.col("count") == F.size("antecedent"))
        .drop("count")
    )


def _grow_rules_levelwise(
    examples: DataFrame, baskets: DataFrame, min_count: int, max_trials: int
) -> Iterator[DataFrame]:
    """Yield the frequent rules that match any of ``baskets``, one DataFrame per antecedent length (Apriori-style).

    A rule is extended only if it meets the minimum support, its confidence is below 1 and each of its tokens reduces
    its coverage. No other rule can lead to one with higher confidence than all of its generalizations.
    """
    if baskets.isEmpty():
        return
    antecedent_items = F.filter(
        "items", lambda item: F.array_contains("antecedent", item.token)
    )
    extension_items = F.filter(
        "items", lambda item: item.token > F.array_max("antecedent")
    )
    itemsets = baskets.select(F.explode("items").alias("next")).select(
        F.array("next").alias("items")
    )
    frontier = None
    while True:
        rules = store(
            _evaluate_candidate_rules(
                examples,
                _itemsets_to_antecedents(itemsets).distinct(),
                min_count,
                max_trials,
            )
        )
        yield rules
        inexact_rules = rules.filter("confidence < 1")
        frontier = (
            inexact_rules
            if frontier is None
            else store(_filter_more_specific_rules(inexact_rules, frontier))
        )
        if frontier.isEmpty():
            return
        matches = _match_rules(
            baskets.select("key", F.col("items.token").alias("tokens")), frontier
        )
        matched_baskets = (
            matches.select("key", "antecedent")
            .join(baskets, "key")
            .withColumn("own", antecedent_items)
        )
        itemsets = matched_baskets.withColumn(
            "next", F.explode(extension_items)
        ).select(F.array_append("own", F.col("next")).alias("items"))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens forms a rule with the same verdict and at least its confidence."""
    masks = F.sequence(F.lit(1), F.expr("shiftleft(1L, size(antecedent)) - 1"))
    subsets = F.transform(
        masks, lambda mask: F.filter("antecedent", lambda _, i: F.getbit(mask, i) == 1)
    )
    proper_subsets = rules.withColumn("part", F.explode(subsets)).filter(
        F.col("part") != F.col("antecedent")
    )
    general_rules = rules.select(
        F.col("antecedent").alias("part"),
        "verdict",
        F.col("confidence").alias("as_sure"),
    )
    redundant = (
        proper_subsets.join(general_rules, ["part", "verdict"])
        .filter("as_sure >= confidence")
        .select("antecedent")
    )
    return rules.join(redundant, "antecedent", "left_anti")


def mine_rules(
    labelled_urls: DataFrame, params: MiningParams = MiningParams()
) -> MinedRules:
    """Mine association rules for :func:`classify_urls` from a DataFrame of ``url`` and ``verdict``.

    Each rule has an ``antecedent`` (its tokens), the majority ``verdict`` of the matching URLs, its ``support`` as a
    URL count, its ``confidence``, and its ``rarest`` token. Rows whose verdict is neither ``allow`` nor ``block`` are
    ignored, and duplicate rows are each counted. If there are too few labels, no rules are returned.
    """
    valid_urls = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = store(
        valid_urls.groupBy(
            F.sort_array(url_tokens(text_or_empty("url"))).alias("tokens")
        )
        .agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(f"{verdict}ed")
                for verdict in (BLOCK, ALLOW)
            ]
        )
        .withColumn("key", F.md5(F.array_join("tokens", " ")))
    )
    num_urls = examples.agg(F.sum(F.col("blocked") + F.col("allowed"))).first()[0] or 0
    min_count = max(params.min_count, math.ceil(params.min_support * num_urls), 1)

    copies = (F.col("blocked") + F.col("allowed")).alias("copies")
    postings = examples.select("key", copies, F.explode("tokens").alias("token"))
    frequent_tokens = store(_find_frequent_tokens(postings, min_count))
    leader_postings = postings.join(frequent_tokens.filter("token = leader"), "token")
    baskets = store(
        leader_postings.groupBy("key", "copies").agg(
            F.collect_list(F.struct("urls", "token")).alias("items")
        )
    )

    is_short = F.size("items") <= params.tree_tokens
    max_trials = params.max_sets_per_url * num_urls
    fp_growth_rules = _evaluate_candidate_rules(
        examples,
        _mine_frequent_itemsets(baskets.filter(is_short), min_count),
        min_count,
        max_trials,
    )
    levelwise_rules = _grow_rules_levelwise(
        examples, baskets.filter(~is_short), min_count, max_trials
    )
    frequent_rules = reduce(
        DataFrame.union, levelwise_rules, fp_growth_rules
    ).distinct()
    strong_rules = store(
        frequent_rules.filter(F.col("confidence") >= params.min_confidence)
    )
    return MinedRules(
        store(_drop_redundant_rules(strong_rules)),
        frequent_tokens.select("token", "leader"),
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: MinedRules,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to ``page_id`` and ``url``.

    The longest matching listed rule takes precedence and is named in ``rule``; ties go to the first one listed.
    Otherwise the matching mined rule with the highest confidence applies, with ties broken by support and then in
    favour of blocking. If no rule matches, the verdict is ``default``. A null URL, or one without ``://``, has an empty
    host and path and no tokens. Duplicate rows are preserved, and URLs are never truncated. Empty input returns no
    rows, and existing columns with the same names as the output columns are replaced.
    """
    key_col = unique_column_name(pages, "key")
    best_rule_col = unique_column_name(pages, "best")
    urls = pages.select(
        row_key("page_id", "url").alias("key"),
        url_tokens(text_or_empty("url")).alias("tokens"),
    )
    priority = F.struct("confidence", "support", "verdict", "antecedent")
    best_rules = (
        _match_rules(urls, *mined_rules)
        .groupBy(F.col("key").alias(key_col))
        .agg(F.max(priority).alias(best_rule_col))
    )

    url = text_or_empty("url")
    parsed = pages.withColumns(
        {
            key_col: row_key("page_id", "url"),
            "host": url_host(url),
            "path": url_path(url),
        }
    )
    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.name))
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in longest_first
    ]
    return parsed.join(store(best_rules), key_col, "left").select(
        *columns_except(
            pages, ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
        ),
        "host",
        "path",
        F.coalesce(
            *[F.when(is_match, rule.name) for is_match, rule in conditions],
            F.lit(None).cast("string"),
        ).alias("rule"),
        F.coalesce(
            *[F.when(is_match, rule.verdict) for is_match, rule in conditions],
            F.col(best_rule_col)["verdict"],
            F.lit(default),
        ).alias("verdict"),
        F.array_join(F.col(best_rule_col)["antecedent"], " & ").alias("mined_rule"),
        F.col(best_rule_col)["confidence"].alias("confidence"),
    )
