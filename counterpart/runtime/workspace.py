"""Persist intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from counterpart.functions.names import alias_columns, column, quote_all
from counterpart.runtime import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES_SETTING = "spark.counterpart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Conservative per-field memory overhead, excluding variable-length data.
_BYTES_PER_FIELD = 24
_setup_lock = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a broadcast table."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="counterpart-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return storage.join(get_shared_folder(spark), storage.unique_name(label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a subfolder of the shared folder and delete it on exit. It must not be read afterwards."""
    parent = get_shared_folder(spark)
    with storage.FileSystem(spark, parent).temporary_folder(parent, label) as folder:
        yield folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def persist_as_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as a new Parquet table and read it back, failing if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    persisted_df = rows.sparkSession.read.schema(rows.schema).parquet(
        storage.escape_glob(path)
    )
    return persisted_df.select(*quote_all(rows.columns))


def persist_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], path: str | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist the DataFrame and compute aggregate metrics in the same pass.

    Uses :func:`persist_as_parquet` if a path is given and :func:`materialize` otherwise.
    Metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    observed_df = rows.observe(observation, *alias_columns(metrics))
    persisted_df = (
        materialize(observed_df)
        if path is None
        else persist_as_parquet(observed_df, path)
    )
    return persisted_df, observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` the rows and count them in the same pass."""
    persisted_df, metrics = persist_with_metrics(rows, {"n_rows": F.count("*")})
    return persisted_df, metrics["n_rows"]


def persist_iteration(
    rows: DataFrame, count_condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Persist an iteration's state and count its rows, optionally only those matching ``count_condition``.

    A checkpoint inherits Spark's size estimate, which every join multiplies. After several iterations the estimate
    has millions of digits and query planning hangs. Writing Parquet to the shared folder resets it to the actual size.
    """
    n_rows = F.count("*") if count_condition is None else F.count_if(count_condition)
    persisted_df, metrics = persist_with_metrics(
        rows, {"n_rows": n_rows}, new_scratch_path(rows.sparkSession, "pass")
    )
    return persisted_df, metrics["n_rows"]


def estimate_size_bytes(schema: StructType) -> Column:
    """Build an aggregate giving an upper estimate of the columns' memory size, or infinity if any contains a map."""
    row_bytes = sum(
        (_estimate_value_bytes(column(field.name), field.dataType) for field in schema),
        F.lit(0.0),
    )
    return F.zeroifnull(F.sum(row_bytes))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    overhead = F.lit(float(_BYTES_PER_FIELD))
    if isinstance(data_type, (StringType, BinaryType)):
        return overhead + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            overhead,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, overhead)
    return overhead if isinstance(data_type, AtomicType) else F.lit(float("inf"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and measure the DataFrame in one pass, adding a broadcast hint if it is within the threshold.

    A larger DataFrame is returned without the hint and falls back to a shuffle join.
    """
    persisted_df, metrics = persist_with_metrics(
        df, {"size": estimate_size_bytes(df.schema)}
    )
    return (
        F.broadcast(persisted_df)
        if metrics["size"] <= get_broadcast_threshold(df.sparkSession)
        else persisted_df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of control data, such as check results or manifest entries."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
