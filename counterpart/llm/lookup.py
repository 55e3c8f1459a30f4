"""Skew-tolerant joins against lookup tables that grow with the corpus."""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType

from counterpart.functions.names import unique_column_name
from counterpart.operators.bloom import key_hash, prefilter_by_key_hashes
from counterpart.operators.skew import find_hot_keys, salted_left_join
from counterpart.runtime.workspace import (
    get_broadcast_threshold,
    persist_with_metrics,
    estimate_size_bytes,
)

_MIN_BYTES_PER_TASK = 4 << 20


def checkpoint_with_metrics(
    df: DataFrame, extra_metrics: Mapping[str, Column] | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute ``n_rows``, ``size`` and any extra metrics. Coalesce to avoid tiny partitions."""
    size_metrics = {"n_rows": F.count("*"), "size": estimate_size_bytes(df.schema)}
    persisted_df, metrics = persist_with_metrics(
        df, size_metrics | dict(extra_metrics or {})
    )
    return (
        persisted_df.coalesce(max(1, math.ceil(metrics["size"] / _MIN_BYTES_PER_TASK))),
        metrics,
    )


class Lookup:
    """A lookup table with one row per ``key``, checkpointed and measured once for reuse across joins.

    Uses a broadcast join if ``may_broadcast`` is set and the measured size is within the session's broadcast
    threshold. Otherwise uses a shuffle join with salted hot keys. Both strategies return the same rows.
    """

    def __init__(self, table: DataFrame, key: str, may_broadcast: bool = True):
        self.table, metrics = checkpoint_with_metrics(table)
        self.n_rows: int = metrics["n_rows"]
        self._key = key
        self.is_small = may_broadcast and metrics["size"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def attach(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Left join the lookup table, adding the matching row as a struct in ``output_col`` (null if unmatched)."""
        key_col = unique_column_name(df, f"_{output_col}_key")
        value_columns = [name for name in self.table.columns if name != self._key] or [
            F.lit(True)
        ]
        lookup_df = self.table.select(
            F.col(self._key).alias(key_col), F.struct(*value_columns).alias(output_col)
        )
        keyed_df = df.withColumn(key_col, key)
        if self.is_small:
            return keyed_df.join(F.broadcast(lookup_df), key_col, "left").drop(key_col)
        salt_columns = [
            field.name
            for field in keyed_df.schema
            if _is_primitive_type(field.dataType)
        ]
        return salted_left_join(
            keyed_df,
            lookup_df,
            [key_col],
            find_hot_keys(keyed_df, [key_col]),
            salt_columns,
        ).drop(key_col)

    def matching(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Like :meth:`attach`, but as an inner join. A Bloom filter prunes unmatched rows before any shuffle."""
        key_col = unique_column_name(df, "_key")
        keyed_df = df.withColumn(
            key_col, key.cast(self.table.schema[self._key].dataType)
        )
        if not self.is_small:
            [keyed_df] = prefilter_by_key_hashes(
                [keyed_df],
                [key_col],
                self.table.select(key_hash([self._key])),
                self.n_rows,
            )
        return (
            self.attach(keyed_df, F.col(key_col), output_col)
            .filter(F.isnotnull(output_col))
            .drop(key_col)
        )

    def without(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is not in the lookup table (anti join)."""
        match_col = unique_column_name(df, "_found")
        return (
            self.attach(df, key, match_col).filter(F.isnull(match_col)).drop(match_col)
        )


def _is_primitive_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_primitive_type(data_type.elementType)
    return isinstance(data_type, (NumericType, StringType, BinaryType))
