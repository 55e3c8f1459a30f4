"""Load delimited text with a known schema into a table, or validate it against one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from counterpart.functions.names import quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import all_findings
from counterpart.operators.pairing import pair_by_key
from counterpart.operators.schemas import conform_by_position
from counterpart.runtime import storage
from counterpart.runtime.workspace import materialize
from counterpart.sources.delimited import DelimitedFiles
from counterpart.sources.tables import overwrite_partition


def load_side(
    files: DelimitedFiles, schema: StructType, table_path: str, side: int
) -> None:
    """Parse one side's files into a typed table, overwriting only that side's partition.

    Lines whose field count does not match the schema are dropped; values that cannot be cast become null.
    """
    overwrite_partition(
        conform_by_position(files.records(len(schema)), schema),
        table_path,
        "side",
        side,
    )


def read_loaded_table(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`load_side`, returning ``side`` followed by the schema's columns."""
    table_schema = StructType([StructField("side", IntegerType()), *schema])
    return (
        spark.read.schema(table_schema)
        .parquet(storage.escape_glob(table_path))
        .select(*quote_all(table_schema.names))
    )


def check_export(
    table: DataFrame,
    export: DelimitedFiles,
    keys: Sequence[str],
    rules: Rules | None = None,
) -> DataFrame:
    """Return the differing cells and unpaired rows between a table (left) and its text export (right)."""
    records = materialize(conform_by_position(export.records(), table.schema))
    return all_findings(pair_by_key(table, records, keys, keep_unpaired=True), rules)
