"""URL filtering with association rules: token combinations that occur mostly in URLs labelled bad.

FP-growth generates candidate itemsets that are frequent among bad URLs. Their support and confidence are then
computed over all labelled URLs. Counting and filtering both use an inverted index from tokens to rules,
so a URL is only checked against rules that share a token with it, and the corpus is never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, chain, combinations, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from counterpart.functions.names import column, unique_column_name
from counterpart.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    extract_host,
    longest_site_rule,
    extract_path,
    extract_tokens,
)
from counterpart.runtime.workspace import materialize_and_count, get_shuffle_partitions

# The support threshold bounds the number of frequent tokens and itemsets. Exceeding this limit raises an error.
MAX_PATTERNS = 1_000_000

_BLOCK_TOKENS = 3
_MAX_UNSPLIT_BASKET_TOKENS = 12


class TokenRule(NamedTuple):
    """An association rule. ``support`` is the fraction of all labelled URLs that contain these tokens and are bad."""

    tokens: tuple[str, ...]
    support: float
    confidence: float


def mine_token_rules(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "bad",
    min_support: float = 0.0005,
    min_count: int = 5,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> list[TokenRule]:
    """Mine rules of up to ``max_tokens`` tokens from rows with a boolean label, sorted by descending confidence.

    A rule must meet ``min_support`` and ``min_confidence`` and match at least ``min_count`` bad URLs. It is pruned if
    a proper subset is also a rule. Rows with a null URL or label are ignored, and duplicate rows count separately.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.filter(
        column(url_col).isNotNull() & column(label_col).isNotNull()
    )
    tokenized_df = valid_df.select(
        extract_tokens(column(url_col)),
        column(label_col),
        F.monotonically_increasing_id(),
    )
    examples_df, n_examples = materialize_and_count(
        tokenized_df.toDF("tokens", "bad", "serial")
    )
    min_support_count = max(1, min_count, math.ceil(min_support * n_examples))
    token_groups = _frequent_tokens(examples_df, min_support_count)
    patterns = _frequent_patterns(
        examples_df.filter("bad"), set(token_groups), min_support_count, max_tokens
    )

    matches_df = examples_df.select(
        F.explode(_match_patterns(spark, patterns, F.col("tokens"))).alias("pattern"),
        "bad",
    )
    counts_df = matches_df.groupBy("pattern").agg(
        F.count_if("bad").alias("n_bad"), F.count("*").alias("n_all")
    )
    rules_df = counts_df.filter(
        (F.col("n_bad") >= min_support_count)
        & (F.col("n_bad") / F.col("n_all") >= min_confidence)
    )
    rules = [
        TokenRule(tuple(pattern), n_bad / n_examples, n_bad / n_all)
        for pattern, n_bad, n_all in rules_df.collect()
    ]
    antecedents = {rule.tokens for rule in rules}
    minimal_rules = [
        rule for rule in rules if antecedents.isdisjoint(_proper_subsets(rule.tokens))
    ]
    _check_pattern_limit(
        sum(
            math.prod(len(token_groups[token]) for token in rule.tokens)
            for rule in minimal_rules
        )
    )
    expanded_rules = [
        rule._replace(tokens=tuple(sorted(tokens)))
        for rule in minimal_rules
        for tokens in product(*map(token_groups.get, rule.tokens))
    ]
    return sorted(
        expanded_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def filter_urls(
    pages_df: DataFrame,
    token_rules: Sequence[TokenRule],
    site_rules: Sequence[SiteRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching site ``rule``, the first matching ``token_rule``, and ``verdict``.

    Site rules take precedence. If none matches, a URL is blocked when a token rule matches and allowed otherwise.
    A URL that is null or lacks ``://`` has an empty host and path and no tokens. Rows are evaluated independently.
    """
    site_rule_col = unique_column_name(pages_df, "_located")
    url = column(url_col).cast("string")
    token_rule = F.get(
        _match_patterns(
            pages_df.sparkSession,
            [rule.tokens for rule in token_rules],
            extract_tokens(url),
        ),
        0,
    )
    parsed_df = pages_df.withColumns(
        {"host": extract_host(url), "path": extract_path(url), "token_rule": token_rule}
    )
    matched_df = parsed_df.withColumn(
        site_rule_col, longest_site_rule(F.col("host"), F.col("path"), site_rules)
    )
    site_rule = F.col(site_rule_col)
    token_verdict = F.when(F.isnull("token_rule"), ALLOW).otherwise(BLOCK)
    rule = F.concat(site_rule["host"], site_rule["path"])
    verdict = F.coalesce(site_rule["verdict"], token_verdict)
    return matched_df.withColumns({"rule": rule, "verdict": verdict}).drop(
        site_rule_col
    )


def _frequent_tokens(
    examples_df: DataFrame, min_support_count: int
) -> dict[str, list[str]]:
    """Return the tokens found in at least ``min_support_count`` bad examples.

    Tokens that always co-occur are grouped under one representative, and only the representative is mined.
    """
    occurrences_df = examples_df.select(
        F.explode("tokens").alias("token"), "bad", F.xxhash64("serial").alias("example")
    )
    counts_df = occurrences_df.groupBy("token").agg(
        F.count_if("bad").alias("n_bad"), F.bit_xor("example").alias("examples")
    )
    tokens_by_fingerprint = defaultdict(list)
    for row in _collect_bounded(counts_df.filter(F.col("n_bad") >= min_support_count)):
        tokens_by_fingerprint[row.examples].append(row.token)
    return {min(tokens): tokens for tokens in tokens_by_fingerprint.values()}


def _frequent_patterns(
    examples_df: DataFrame, tokens: set[str], min_support_count: int, max_tokens: int
) -> list[tuple[str, ...]]:
    """Return candidate itemsets as sorted tuples: a superset of those in at least ``min_support_count`` examples."""
    if not tokens:
        return []
    spark = examples_df.sparkSession
    broadcast_tokens = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("array<array<string>>")
    def split_into_baskets(token_lists: pa.Array) -> pa.Array:
        baskets = [
            _build_baskets(
                sorted(broadcast_tokens.value.intersection(url_tokens)), max_tokens
            )
            for url_tokens in token_lists.to_pylist()
        ]
        return pa.array(baskets, pa.list_(pa.list_(pa.string())))

    baskets_df, n_baskets = materialize_and_count(
        examples_df.select(F.explode(split_into_baskets("tokens")).alias("items"))
    )
    # Spark uses ceil(minSupport * n_baskets), so subtract 0.5 to guard against floating-point rounding errors.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(
        F.size("items") <= max_tokens
    )
    return [tuple(sorted(row["items"])) for row in _collect_bounded(itemsets_df)]


def _build_baskets(tokens: list[str], max_tokens: int) -> list[list[str]]:
    """Split the tokens into baskets that together cover every combination of ``max_tokens`` tokens.

    FP-growth enumerates every subset of a frequent basket, which takes exponential time for long, similar URLs, so
    long URLs are split into several small baskets. This can only overestimate support, which is recounted later.
    """
    if len(tokens) <= max(_MAX_UNSPLIT_BASKET_TOKENS, _BLOCK_TOKENS * max_tokens):
        return [tokens]
    return [
        list(chain(*blocks))
        for blocks in combinations(batched(tokens, _BLOCK_TOKENS), max_tokens)
    ]


def _collect_bounded(df: DataFrame) -> list[Row]:
    materialized_df, n_rows = materialize_and_count(df)
    _check_pattern_limit(n_rows)
    return materialized_df.collect()


def _check_pattern_limit(n_patterns: int) -> None:
    if n_patterns > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} patterns are frequent; raise min_support"
        )


def _proper_subsets(tokens: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
    return chain.from_iterable(
        combinations(tokens, size) for size in range(1, len(tokens))
    )


def _match_patterns(
    spark: SparkSession, patterns: Sequence[tuple[str, ...]], tokens: Column
) -> Column:
    """Return the patterns that are subsets of ``tokens``, in input order. Each is indexed by its rarest token."""
    token_counts = Counter(chain.from_iterable(patterns))
    postings = defaultdict(list)
    for rank, pattern in enumerate(patterns):
        postings[min(pattern, key=token_counts.get)].append((rank, pattern))
    index = spark.sparkContext.broadcast(dict(postings))

    def find_matches(token_set: set[str]) -> list[tuple[str, ...]]:
        candidates = chain.from_iterable(
            index.value.get(token, ()) for token in token_set
        )
        return [
            pattern
            for _, pattern in sorted(
                posting for posting in candidates if token_set.issuperset(posting[1])
            )
        ]

    @F.arrow_udf("array<array<string>>")
    def match_patterns(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            [find_matches(set(url_tokens)) for url_tokens in token_lists.to_pylist()],
            pa.list_(pa.list_(pa.string())),
        )

    return match_patterns(tokens)
