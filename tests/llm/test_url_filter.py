"""Test listed and mined URL rules against brute-force rule matching and itemset counting. All URLs are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from emberwick.llm import jobs
from emberwick.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRules,
    MiningParams,
    TooManyItemsetsError,
    classify_urls,
    mine_rules,
)
from emberwick.workspace import create_small_df
from tests.llm.corpus import lowercase_ascii
from tests.support import assert_rows, get_physical_plan, read_parquet_rows

LABELLED_URLS_SCHEMA = "page_id bigint, url string, verdict string"


def test_url_job_parses_urls_and_applies_longest_listed_rule(spark, corpus_dir):
    expected = []
    for page in read_parquet_rows(corpus_dir, "pages.parquet"):
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host, path = lowercase_ascii(host_and_path.partition("/")[0]), "".join(
            host_and_path.partition("/")[1:]
        )
        matching_rules = [
            r
            for r in jobs.LISTED_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.name), default=None)
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule and rule.name,
                rule and rule.verdict,
                True,
            )
        )
    verdicts_df = jobs.url_verdicts(spark, corpus_dir)
    listed_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    has_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    assert_rows(
        verdicts_df.select(
            "page_id", "host", "path", "rule", listed_verdict, has_verdict
        ),
        expected,
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def proper_subsets(tokens: tuple[str, ...]):
    return (
        subset
        for size in range(1, len(tokens))
        for subset in combinations(tokens, size)
    )


def brute_force_rules(examples: list[tuple[list[str], str]]) -> list[tuple]:
    """Enumerate itemsets of any size and return the non-redundant rules with support >= 10 and confidence >= 0.8."""
    ids_by_token = defaultdict(set)
    for example_id, (tokens, _) in enumerate(examples):
        for token in tokens:
            ids_by_token[token].add(example_id)
    itemset_counts = {}
    stack = [((token,), example_ids) for token, example_ids in ids_by_token.items()]
    while stack:
        itemset, example_ids = stack.pop()
        verdict_counts = Counter(examples[example_id][1] for example_id in example_ids)
        if max(verdict_counts.values()) >= 10:
            itemset_counts[itemset] = verdict_counts
            supersets = [
                ((*itemset, token), example_ids & ids_by_token[token])
                for token in ids_by_token
                if token > itemset[-1]
            ]
            stack += [
                (tokens, matching_ids)
                for tokens, matching_ids in supersets
                if len(matching_ids) >= 10
            ]
    candidates = {
        itemset: (*counts.most_common(1)[0], max(counts.values()) / counts.total())
        for itemset, counts in itemset_counts.items()
    }
    strong_rules = {
        itemset: rule
        for itemset, rule in candidates.items()
        if rule[1] >= 10 and rule[2] >= 0.8
    }
    return [
        (itemset, *rule)
        for itemset, rule in strong_rules.items()
        if not any(
            subrule and subrule[0] == rule[0] and subrule[2] >= rule[2]
            for subrule in map(strong_rules.get, proper_subsets(itemset))
        )
    ]


def expand_rules(mined: MinedRules):
    """Expand each rule into one row per combination of the tokens equivalent to its representative (leader) tokens."""
    tokens_by_representative = defaultdict(list)
    for token, representative in mined.leaders.collect():
        tokens_by_representative[representative].append(token)
    rules = [
        (sorted(tokens), rule.verdict, rule.support, rule.confidence)
        for rule in mined.rules.collect()
        for tokens in product(*map(tokens_by_representative.get, rule.antecedent))
    ]
    schema = (
        "antecedent array<string>, verdict string, support bigint, confidence double"
    )
    return create_small_df(mined.rules.sparkSession, rules, schema)


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng, rows, examples = random.Random(10), [], []
    for page_id in range(600):
        prefix = rng.choice(["free", "daily", "best"])
        suffix = rng.choice(["bets", "news", "pills"])
        section = rng.choice(["shop", "about"])
        should_block = (prefix, suffix) == ("free", "bets") or (suffix, section) == (
            "pills",
            "shop",
        )
        verdict = BLOCK if should_block != (rng.random() < 0.03) else ALLOW
        rows.append(
            (page_id, f"http://{prefix}-{suffix}.test/{section}/{page_id}", verdict)
        )
        site_token = f"site:{prefix}-{suffix}.test"
        examples.append(
            (
                [
                    f"host:{prefix}",
                    f"host:{suffix}",
                    "host:test",
                    f"path:{section}",
                    site_token,
                ],
                verdict,
            )
        )
    expected = brute_force_rules(examples)
    mined = mine_rules(
        create_small_df(
            spark,
            [*rows, (None, None, BLOCK), (1, rows[0][1], None)],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert_rows(expand_rules(mined), expected)

    unseen_rows = [
        (1, "https://Bets.Free.other/", BLOCK),
        (1, "https://free-news.other/", ALLOW),
        (2, "https://pills.other/x/shop", BLOCK),
        (2, "https://pills.other/x/shop", BLOCK),
        (3, "https://pills.chemist.other/shop", ALLOW),
        (None, None, ALLOW),
    ]
    pages = create_small_df(spark, unseen_rows, LABELLED_URLS_SCHEMA).withColumns(
        {"verdict": F.lit(0), "key": F.lit(1), "best": F.lit(2)}
    )
    verdicts_df = classify_urls(pages, [ListedRule("chemist.other", "/", ALLOW)], mined)
    assert_rows(
        verdicts_df.select("page_id", "url", "verdict", "key", "best"),
        [(*row, 1, 2) for row in unseen_rows],
    )


def test_frequent_url_with_hundreds_of_tokens_avoids_itemset_explosion(spark):
    long_url = "http://spam.test/" + "/".join(f"part{i}" for i in range(300))
    rows = [
        (i, long_url, BLOCK) if i % 3 == 0 else (i, f"http://site{i}.test/", ALLOW)
        for i in range(90)
    ]
    pages = create_small_df(spark, rows, LABELLED_URLS_SCHEMA)
    verdicts_df = classify_urls(
        pages, [], mine_rules(pages, MiningParams(tree_tokens=8))
    )
    assert_rows(verdicts_df.select("page_id", "url", "verdict"), rows)


@pytest.mark.parametrize("tree_tokens", [0, 8, 12])
def test_mines_all_rules_from_long_urls(spark, tree_tokens):
    """The verdict depends on the interaction of two tokens; neither is predictive on its own."""
    rng, rows, examples = random.Random(11), [], []
    for page_id in range(200):
        words = [word for word in "abcdefghijklmnopqr" if rng.random() < 0.6]
        words += ["twin"] * ("a" in words)
        verdict = BLOCK if ("a" in words) == ("b" in words) else ALLOW
        rows.append((page_id, "http://site.test/" + "/".join(words), verdict))
        examples.append(
            (
                [
                    "host:site",
                    "host:test",
                    "site:site.test",
                    *[f"path:{word}" for word in words],
                ],
                verdict,
            )
        )
    expected = brute_force_rules(examples)
    assert {("path:a", "path:b"), ("path:b", "path:twin")} <= {
        rule[0] for rule in expected
    }
    mined = mine_rules(
        create_small_df(spark, rows, LABELLED_URLS_SCHEMA),
        MiningParams(tree_tokens=tree_tokens),
    )
    assert_rows(expand_rules(mined), expected)
    assert mined.rules.filter(
        ~F.array_contains("antecedent", F.col("rarest"))
    ).isEmpty()


@pytest.mark.parametrize("tree_tokens", [0, 12])
def test_mines_rule_with_four_token_antecedent(spark, tree_tokens):
    paths = [
        "/".join(words) for words in product(*[(word, "") for word in "abcd"])
    ] * 10
    rows = [
        (i, f"http://site.test/{path}", BLOCK if path == "a/b/c/d" else ALLOW)
        for i, path in enumerate(paths)
    ]
    pages = create_small_df(spark, rows, LABELLED_URLS_SCHEMA)
    verdicts_df = classify_urls(
        pages, [], mine_rules(pages, MiningParams(tree_tokens=tree_tokens))
    )
    assert_rows(verdicts_df.select("page_id", "url", "verdict"), rows)


def test_mines_rules_for_ip_addresses_and_numeric_paths(spark):
    verdicts = {
        "192.0.2.2/": BLOCK,
        "192.0.2.0/": ALLOW,
        "site.test/18": BLOCK,
        "site.test/17": ALLOW,
    }
    rows = [
        (i, f"http://{url}", verdict)
        for i, (url, verdict) in enumerate([*verdicts.items()] * 10)
    ]
    pages = create_small_df(spark, rows, LABELLED_URLS_SCHEMA)
    assert_rows(
        classify_urls(pages, [], mine_rules(pages)).select("page_id", "url", "verdict"),
        rows,
    )


def test_long_url_with_mixed_verdicts_avoids_itemset_explosion(spark):
    words = [f"part{i}" for i in range(40)]
    long_url_rows = [
        (0, "http://site.test/" + "/".join(words), verdict)
        for verdict in (ALLOW, BLOCK) * 10
    ]
    single_word_rows = [
        (1, f"http://site.test/{word}", verdict)
        for word in words
        for verdict in (ALLOW, BLOCK)
    ]
    assert mine_rules(
        create_small_df(spark, long_url_rows + single_word_rows, LABELLED_URLS_SCHEMA)
    ).rules.isEmpty()


def test_always_co_occurring_tokens_collapse_into_few_rules(spark):
    groups = ["/".join(f"{letter}{i}" for i in range(30)) for letter in "abcd"]
    paths = list(product(*[(group, "") for group in groups])) * 10
    rows = [
        (i, "http://site.test/" + "/".join(path), BLOCK if all(path) else ALLOW)
        for i, path in enumerate(paths)
    ]
    mined = mine_rules(create_small_df(spark, rows, LABELLED_URLS_SCHEMA))
    assert mined.rules.count() < 10
    unseen_rows = [
        (1, "http://other.test/a7/b29/c13/d5", BLOCK),
        (2, "http://other.test/a7/a8/b1/c2", ALLOW),
    ]
    assert_rows(
        classify_urls(
            create_small_df(spark, unseen_rows, LABELLED_URLS_SCHEMA), [], mined
        ).select("page_id", "url", "verdict"),
        unseen_rows,
    )


def test_long_noisy_urls_raise_too_many_itemsets_with_hint(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(40)]
    rows = [
        (
            i,
            "http://a.test/" + "/".join(rng.sample(words, 20)),
            rng.choice([ALLOW, BLOCK]),
        )
        for i in range(1000)
    ]
    with pytest.raises(TooManyItemsetsError, match="raise min_support"):
        mine_rules(
            create_small_df(spark, rows, LABELLED_URLS_SCHEMA),
            MiningParams(max_sets_per_url=1000),
        )


def test_confidence_ties_prefer_higher_support_then_block(spark):
    tied_rules = [("path:a", ALLOW, 20), ("path:b", BLOCK, 10), ("path:c", ALLOW, 10)]
    schema = "antecedent array<string>, rarest string, verdict string, support bigint, confidence double"
    rules_df = create_small_df(
        spark, [([rule[0]], *rule, 0.9) for rule in tied_rules], schema
    )
    mined = MinedRules(
        rules_df, rules_df.selectExpr("rarest AS token", "rarest AS leader")
    )
    rows = [(1, "http://site.test/a/b", ALLOW), (2, "http://site.test/b/c", BLOCK)]
    assert_rows(
        classify_urls(
            create_small_df(spark, rows, LABELLED_URLS_SCHEMA), [], mined
        ).select("page_id", "url", "verdict"),
        rows,
    )
