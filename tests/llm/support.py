"""Synthetic text generators and assertions shared by the corpus operator tests."""

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all
from tests.support import assert_same_rows

SYLLABLES = (
    "an be co di el fa gu ho in ja ke lo mi nu or pa qui re su ta ve wo ér ü".split()
)
# Column names that the operators use internally, plus names that require quoting.
COLLIDING_COLUMN_NAMES = """
    id key row found first count line lines site size digest weight rank hash position bucket model distance
    _salt _SALT_ _slice _offset _found _finding _removals _verdict _verdict_key _spans _judged a.b `c`
""".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of roughly ``n_words`` random words, split into sentences and lines."""
    sentences = [
        " ".join(random_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(max(1, n_words // 10))
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def with_colliding_columns(df: DataFrame, extra_names: Sequence[str] = ()) -> DataFrame:
    extra_cols = [
        F.lit(name).alias(name)
        for name in [*COLLIDING_COLUMN_NAMES, *extra_names]
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("unhashable")
    )


def assert_other_columns_pass_through(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> None:
    """Assert that columns colliding with internal names are preserved and those colliding with outputs are replaced."""
    baseline_df = operator(df)
    output_cols = [
        name.upper()
        for name in baseline_df.columns
        if name not in [*df.columns, *COLLIDING_COLUMN_NAMES]
    ]
    actual_df = operator(with_colliding_columns(df, output_cols))
    passthrough_cols = [
        name for name in COLLIDING_COLUMN_NAMES if name not in baseline_df.columns
    ]
    expected = [(*row, *passthrough_cols) for row in baseline_df.collect()]
    assert_same_rows(
        actual_df.select(*quote_all([*baseline_df.columns, *passthrough_cols])),
        expected,
    )
    assert (
        len(actual_df.columns) == len(baseline_df.columns) + len(passthrough_cols) + 1
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
