"""Line archives: the files under both roots, represented as a single table with one row per line.

An archive has the columns ``dataset``, ``side`` (1 or 2), ``file_name``, ``line_no`` (1-based) and
``line``. It lets a single job validate all datasets and report the exact location of a malformed line.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterpart.functions.fields import is_blank
from counterpart.runtime import storage, task_files
from counterpart.runtime.workspace import (
    broadcast_if_small,
    persist_with_metrics,
    materialize,
)
from counterpart.sources.delimited import DATA_FILE_PREFIX
from counterpart.sources.manifest import MANIFEST_FILE

ARCHIVE_SCHEMA = (
    "dataset string, side int, file_name string, line_no bigint, line string"
)
SIDES = (1, 2)
FILE_KEY = ["dataset", "side", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]
LINES_PER_CHUNK = 500_000

# Names that some file systems reject, or that Hadoop treats as a checksum, an in-progress copy or compressed data.
_UNSAFE_FILE_NAME_PATTERN = r"(?is)[^ -~]|[:/]|\A.{200}|\A\.*\z|\.(crc|_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_UNSAFE_FOLDER_PATTERN = r"[:\x00]|(\A|/)([^/]{200}|\.{0,2}(/|\z))|/part-"
_OTHER_FILE_PREFIX = "other-"


@dataclass(frozen=True)
class ComparisonPaths:
    """Input paths for a directory comparison."""

    root1: str
    root2: str
    manifest_folder: str


def is_data_file() -> Column:
    return F.col("file_name").startswith(DATA_FILE_PREFIX)


def get_first_lines(lines: DataFrame, search_limit: int = 10) -> DataFrame:
    """Return the first non-blank line of each file, if any, as a materialized DataFrame.

    Spark uses sort-based aggregation for string aggregates, so only the text of each file's first ``search_limit``
    lines is retained. If a file's first non-blank line comes later, the search is retried with a higher limit.
    """
    leading_line = F.when(F.col("line_no") <= search_limit, F.col("line"))
    min_line_no = F.min("line_no").alias("line_no")
    candidates = (
        lines.filter(~is_blank(F.col("line")))
        .groupBy(*FILE_KEY, leading_line.alias("line"))
        .agg(min_line_no)
    )
    first_lines = candidates.groupBy(*FILE_KEY).agg(
        min_line_no, F.min_by("line", "line_no").alias("line")
    )
    first_lines, metrics = persist_with_metrics(
        first_lines, {"latest_start": F.zeroifnull(F.max("line_no"))}
    )
    max_first_line_no = metrics["latest_start"]
    return (
        first_lines
        if max_first_line_no <= search_limit
        else get_first_lines(lines, max_first_line_no)
    )


def capture_lines(spark: SparkSession, root1: str, root2: str) -> DataFrame:
    """Build an archive from the files at ``<root>/<dataset>/<file>``. Spark skips names starting with ``_`` or ``.``.

    Large files are read in splits, so line numbers are derived from the cumulative line counts of the splits.
    """

    def read_side(side: int, root: str) -> DataFrame:
        path_parts = F.split(
            F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))),
            "/",
        )
        fs = storage.FileSystem(spark, root)
        is_empty = fs.exists(root) and not any(fs.find(root, "*/*"))
        return spark.read.text(
            [] if is_empty else storage.join(storage.escape_glob(root), "*", "*")
        ).select(
            F.element_at(path_parts, -2).alias("dataset"),
            F.lit(side).alias("side"),
            F.element_at(path_parts, -1).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )

    lines = materialize(
        read_side(1, root1)
        .union(read_side(2, root2))
        .withColumn("serial", F.monotonically_increasing_id())
    )
    splits = lines.groupBy(*FILE_KEY, "split").agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy(*FILE_KEY).orderBy("split"))
    offsets = splits.select(
        *FILE_KEY, "split", (last_line_no - F.col("last_serial")).alias("offset")
    )
    line_no = F.col("serial") + F.col("offset")
    return lines.join(offsets, [*FILE_KEY, "split"]).select(
        *FILE_KEY, line_no.alias("line_no"), "line"
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    datasets_with_header: Iterable[str],
    manifest_lines: DataFrame | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> ComparisonPaths:
    """Extract an archive, and its manifest if provided, to files under a new ``folder``.

    Tasks write directly to the destination. Files longer than ``lines_per_piece`` are split into chunks written in
    parallel, with the header repeated in each chunk for ``datasets_with_header``. If a side has a chunked file or
    an unsafe file name, all of its files are renamed with sequence numbers that preserve the original name order.
    The records in the data files are unaffected. A dataset whose name is not a safe folder under a root is skipped
    on both sides, so comparing it produces an error. ``datasets_with_header`` is consumed only if files are renamed.
    """
    spark = lines.sparkSession
    chunks = lines.filter(F.col("side").isin(*SIDES))
    chunks = chunks.withColumn(
        "piece", F.greatest(F.floor((F.col("line_no") - 1) / lines_per_piece), F.lit(0))
    )
    last_chunks = chunks.groupBy("file_name").agg(F.max("piece").alias("piece"))
    chunks = chunks.filter(~F.col("dataset").rlike(_UNSAFE_FOLDER_PATTERN))
    if not last_chunks.filter(_needs_new_name()).isEmpty():
        chunks = _rename_chunks(_with_repeated_headers(chunks, datasets_with_header))
    target = F.concat_ws("/", F.concat(F.lit("root"), "side"), "dataset", "file_name")
    output_df = chunks.select(target.alias("target"), "line_no", "line")
    if manifest_lines is not None:
        output_df = output_df.union(
            manifest_lines.select(F.lit(f"manifest/{MANIFEST_FILE}"), "line_no", "line")
        )

    fs = storage.FileSystem(spark, folder)
    output_paths = ComparisonPaths(
        *(storage.join(folder, name) for name in ("root1", "root2", "manifest"))
    )
    for path in astuple(output_paths):
        if fs.exists(path):
            raise FileExistsError(path)
        fs.make_folder(path)
    sorted_df = (
        output_df.repartition("target")
        .sortWithinPartitions("target", "line_no")
        .drop("line_no")
    )
    written_files = sorted_df.mapInArrow(
        partial(task_files.write_lines, fs.qualified(folder)), "target string"
    )
    written_files.write.format("noop").mode("append").save()
    if manifest_lines is not None:
        fs.touch(storage.join(output_paths.manifest_folder, MANIFEST_FILE))
    return output_paths


def _needs_new_name() -> Column:
    return (F.col("piece") > 0) | F.col("file_name").rlike(_UNSAFE_FILE_NAME_PATTERN)


def _with_repeated_headers(
    chunks: DataFrame, datasets_with_header: Iterable[str]
) -> DataFrame:
    """Copy each data file's header line into every chunk after the one that contains it."""
    data_chunks = chunks.filter(
        is_data_file() & F.col("dataset").isin(*datasets_with_header)
    )
    starts = data_chunks.groupBy(*FILE_KEY, "piece").agg(
        F.min("line_no").alias("start")
    )
    return chunks.unionByName(
        get_first_lines(data_chunks)
        .join(starts, FILE_KEY)
        .filter("start > line_no")
        .drop("start")
    )


def _rename_chunks(chunks: DataFrame) -> DataFrame:
    """Assign sequential file names to all of a side's chunks if any needs renaming, to avoid name collisions."""
    side_window = Window.partitionBy("dataset", "side")
    prefix = F.when(is_data_file(), DATA_FILE_PREFIX).otherwise(_OTHER_FILE_PREFIX)
    numbered_name = F.format_string(
        "%s%010d",
        prefix,
        F.row_number().over(side_window.orderBy("file_name", "piece")),
    )
    new_name = F.when(
        F.bool_or(_needs_new_name()).over(side_window), numbered_name
    ).otherwise(F.col("file_name"))
    name_mapping = (
        chunks.select(*FILE_KEY, "piece").distinct().withColumn("new_name", new_name)
    )
    return chunks.join(
        broadcast_if_small(name_mapping), [*FILE_KEY, "piece"]
    ).withColumn("file_name", F.col("new_name"))
