import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from counterpart.llm.queries import SITE_RULES
from counterpart.llm.url_filter import TokenRule, filter_urls, mine_token_rules
from counterpart.llm.urls import SiteRule
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import (
    SYLLABLES,
    assert_other_columns_pass_through,
    get_physical_plan,
)
from tests.support import assert_same_rows

SCHEMA = "url string, bad boolean"


def generate_examples(seed, count):
    """Yield URLs labeled bad for host ``casino`` or a path with both ``free`` and ``pills``, with 2% label noise."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki", "blog"])
        path = rng.sample(["free", "pills", *SYLLABLES[:4]], 2)
        is_bad = host == "casino" or set(path) == {"free", "pills"}
        yield f"https://{host}.example/{'-'.join(path)}/{rng.randrange(999)}", is_bad != (
            rng.random() < 0.02
        )


def brute_force_rules(examples, min_count):
    total_counts, bad_counts = Counter(), Counter()
    for url, is_bad in examples:
        host, path = url.removeprefix("https://").split("/", 1)
        tokens = {
            f"{part}:{token}"
            for part, text in (("host", host), ("path", path))
            for token in re.findall(r"[^\W\d]+", text)
        }
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets if is_bad else [])
    candidates = {
        itemset
        for itemset, count in bad_counts.items()
        if count >= min_count and count / total_counts[itemset] >= 0.8
    }
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(
            subset in candidates
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    ]
    return {
        (
            itemset,
            bad_counts[itemset] / len(examples),
            bad_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_itemsets
    }


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    long_urls = [
        f"https://wide.example/{'/'.join(path)}"
        for path in combinations(SYLLABLES[4:], len(SYLLABLES) - 5)
    ]
    examples = [*generate_examples(1, 1500), *product(long_urls, [True, False])]
    null_examples = [(None, True), ("https://news.example/", None)] * 20
    rules = mine_token_rules(
        create_small_df(spark, examples + null_examples, SCHEMA), min_count=10
    )
    assert set(rules) == brute_force_rules(examples, 10)
    assert {rule.tokens for rule in rules} == {
        ("host:casino",),
        ("path:free", "path:pills"),
    }

    classified_df = filter_urls(
        create_small_df(spark, generate_examples(2, 1000), SCHEMA), rules
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert (
        classified_df.filter((F.col("verdict") == "block") == F.col("bad")).count()
        > 960
    )


def test_repeated_long_url_yields_one_rule_per_path_token(spark):
    tokens = {"".join(parts) for parts in product(SYLLABLES, repeat=2)}
    examples = [
        (f"https://a.example/{'/'.join(tokens)}", True),
        ("https://a.example/", False),
    ] * 6
    rules = mine_token_rules(create_small_df(spark, examples, SCHEMA))
    assert rules == [
        TokenRule((f"path:{token}",), 0.5, 1.0) for token in sorted(tokens)
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/x" * 100_000
    expected = [
        (
            "http://A.Example.ORG/es/casino?x#y",
            "a.example.org",
            "/es/casino",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://badexample.org/es/casino",
            "badexample.org",
            "/es/casino",
            "org/",
            "allow",
        ),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.com/DE/Casino?u=http://a.com/de/",
            "É.com",
            "/DE/Casino",
            None,
            "block",
        ),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.org/es/casino")
        ],
    ]
    pages_df = create_small_df(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        filter_urls(pages_df, [TokenRule(("path:casino",), 0.1, 1.0)], SITE_RULES).drop(
            "token_rule"
        ),
        expected,
    )


def test_blocks_on_site_rule_tie_and_rejects_unknown_verdict(spark):
    pages_df = create_small_df(spark, [("http://a.b/cd",)], "url string")
    assert (
        filter_urls(
            pages_df, [], [SiteRule("allow", "a.b", "/"), SiteRule("block", "b", "/cd")]
        )
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError):
        filter_urls(pages_df, [], [SiteRule("maybe", "b")])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages_df = create_small_df(spark, generate_examples(3, 5), SCHEMA)
    assert_other_columns_pass_through(
        lambda df: filter_urls(df, [], SITE_RULES), pages_df
    )
    assert mine_token_rules(pages_df.limit(0)) == []
    assert filter_urls(pages_df.limit(0), []).collect() == []
