"""Helpers shared by the tests."""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from counterpart.operators.skew import HOT_ROWS_SETTING
from counterpart.runtime.workspace import BROADCAST_BYTES_SETTING

# Force small inputs through the large-table code paths: hot key handling, many partitions and no broadcasts.
LARGE_TABLE_SETTINGS = {
    HOT_ROWS_SETTING: 6,
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_comparable(value):
    """Normalize a value for comparison, using repr for floats so NaN equals NaN and 0.0 differs from -0.0."""
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_comparable, value))
    return repr(value) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert (
        not extra and not missing
    ), f"{extra.total()} surplus rows like {list(extra)[:3]}, {missing.total()} lacking like {list(missing)[:3]}"


def run_sql(data_dir: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: Path, query: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert actual.columns == expected_columns
    assert_same_rows(actual, expected_rows)


def write_files(directory: Path, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, encoding="utf-8", newline="")


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted raw lines of all part files in ``output_dir``."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    )
