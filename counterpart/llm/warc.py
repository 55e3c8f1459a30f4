"""Write pages to deterministic, sharded WARC archives and read them back.

Records are sorted by URL and sharded at hash-sampled boundary keys, so the output is byte-identical regardless of
input partitioning or task retries. Each file is written under a temporary name and renamed once complete.
The manifest is committed last, and readers only read the files it lists.
"""

import gzip
import hashlib
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from counterpart.functions.names import column
from counterpart.llm.columns import count_up_to, utf8_or_empty
from counterpart.llm.lookup import Lookup
from counterpart.llm.warc_records import (
    build_info_record,
    build_page_record,
    parse_pages,
)
from counterpart.operators.ordering import number_rows
from counterpart.runtime import storage
from counterpart.runtime.task_files import BUFFER_BYTES, open_folder, whole_file
from counterpart.runtime.workspace import persist_with_metrics

MANIFEST_FOLDER = "manifest"
# Limits the number of boundary keys in the query plan. Above this, shards grow and roll over into more files.
MAX_SHARDS = 50_000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_SAMPLES_PER_SHARD = 64
_URL_SORT_PREFIX_LENGTH = 200
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 500
_TEXT, _NUMBER = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": _TEXT,
        "n_records": _NUMBER,
        "n_bytes": _NUMBER,
        "sha256": _TEXT,
        "first_url": _TEXT,
        "last_url": _TEXT,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": _NUMBER,
        "url": _TEXT,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "refers_to": _NUMBER,
        "refers_to_record": _TEXT,
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: datetime = UNKNOWN_TIME,
    max_file_bytes: int = 1 << 30,
    shard_bytes: int = 32 << 20,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per page to ``folder``, which must not exist, and return the manifest (one row per file).

    Each task writes one shard of about ``shard_bytes`` uncompressed, rolling over to a new file to stay within
    ``max_file_bytes`` compressed. A record above that limit gets its own file. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest integer id is stored and the others become
    revisit records. Null ids sort last, the URL breaks ties, and exact duplicates of the stored row are also stored.
    A null payload is written as empty, a missing URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Empty input produces an empty manifest. Executors must be able to access the folder via pyarrow.
    """
    spark = pages.sparkSession
    filesystem = storage.FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    body = utf8_or_empty(payload)
    records = pages.select(
        column(page_id).cast("long").alias("id"),
        F.make_valid_utf8(column(url).cast("string")).alias("url"),
        F.sha2(body, 256).alias("digest"),
        F.octet_length(body).cast("long").alias("size"),
        body.alias("payload"),
    )
    weight = F.col("size") + _RECORD_BYTES
    index_df, metrics = persist_with_metrics(
        records.drop("payload"), {"weight": F.zeroifnull(F.sum(weight))}
    )
    bounds = _shard_bounds(
        index_df, weight, max(shard_bytes, math.ceil(metrics["weight"] / MAX_SHARDS))
    )
    sorted_df = (
        _with_originals(records, index_df.where(F.col("size") >= min_revisit_bytes))
        .withColumn("key", _sort_key())
        .withColumn(
            "shard",
            count_up_to(
                [bound.encode() for bound in bounds], F.col("key").cast("binary")
            ),
        )
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "key", "url", "digest")
    )
    filesystem.make_folder(folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(_write_shards, filesystem.qualified(folder), date, max_file_bytes)
    manifest = sorted_df.drop("key").mapInArrow(
        write, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.option(storage.MARK_SUCCESS_SETTING, "true").json(
        storage.join(folder, MANIFEST_FOLDER)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest. Raises ``FileNotFoundError`` if the write was never committed."""
    path = storage.join(folder, MANIFEST_FOLDER)
    if not storage.FileSystem(spark, folder).exists(storage.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        storage.escape_glob(path), mode="FAILFAST"
    )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Stream the files written by :func:`write_warc`, returning one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even though a revisit's ``payload`` is null.
    The job fails if a file does not match the manifest or its own digests.
    """
    manifest = read_manifest(spark, folder)
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _RECORD_SCHEMA
    )
    read = partial(
        _read_files, storage.FileSystem(spark, folder).qualified(folder), schema
    )
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit in the output of :func:`read_warc` from the record it references."""
    ref_ids = Lookup(
        records.select("refers_to_record").dropna().distinct(), "refers_to_record"
    )
    lookup = Lookup(
        ref_ids.matching(records, F.col("record_id"), "wanted").select(
            "record_id", "payload"
        ),
        "record_id",
    )
    resolved_df = lookup.attach(records, F.col("refers_to_record"), "stored")
    return resolved_df.withColumn(
        "payload", F.coalesce("payload", "stored.payload")
    ).drop("stored")


def _with_originals(records: DataFrame, index_df: DataFrame) -> DataFrame:
    """Set ``original`` on each revisit and null out its payload before the shuffle."""
    page_key = F.struct(F.isnull("id").alias("nameless"), "id", "url")
    groups = index_df.groupBy("digest").agg(
        F.min(page_key).alias("page"), F.count("*").alias("n_pages")
    )
    joined_df = Lookup(groups.where("n_pages > 1").drop("n_pages"), "digest").attach(
        records, F.col("digest"), "first"
    )
    is_revisit = F.col("first.page") != page_key
    original = F.when(is_revisit, F.col("first.page"))
    payload = F.when(is_revisit, None).otherwise(F.col("payload"))
    return joined_df.withColumns({"original": original, "payload": payload}).drop(
        "first"
    )


def _sort_key() -> Column:
    """Build a bounded-length string key that sorts by URL prefix, then by id."""
    unsigned_id = F.lpad(F.hex(F.col("id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat_ws(
        "\t", F.substring("url", 1, _URL_SORT_PREFIX_LENGTH), unsigned_id
    )


def _shard_bounds(index_df: DataFrame, weight: Column, shard_bytes: int) -> list[str]:
    """Select evenly spaced boundary keys from a deterministic, hash-based weighted sample of the records."""
    bytes_per_sample = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    hash_offset = F.pmod(F.xxhash64("id", "url", "digest"), F.lit(bytes_per_sample))
    n_samples = F.floor((weight + hash_offset) / bytes_per_sample)
    sampled_keys = F.array_repeat(
        _sort_key(), F.least(n_samples, F.lit(_SAMPLES_PER_SHARD)).cast("int")
    )
    ranked_df = number_rows(
        index_df.select(F.explode(sampled_keys).alias("key")), [], ["key"], "rank"
    )
    return sorted(
        {
            row.key
            for row in ranked_df.where(
                F.col("rank") % _SAMPLES_PER_SHARD == 0
            ).collect()
        }
    )


def _write_shards(
    uri: str, date: str, max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        members = (
            (page["url"], build_page_record(page, duplicate_index, date))
            for _, duplicates in groupby(shard_pages, itemgetter("id", "url", "digest"))
            for duplicate_index, page in enumerate(duplicates)
        )
        yield pa.RecordBatch.from_pylist(
            list(_write_rolling_files(folder, shard, date, max_bytes, members)),
            _MANIFEST_SCHEMA,
        )


def _write_rolling_files(
    folder: fs.FileSystem, shard: int, date: str, max_bytes: int, members: Iterator
) -> Iterator[dict]:
    """Write one shard's compressed records. Retries produce identical bytes, so overwriting a file is safe."""
    url, member = next(members)
    file_index = 0
    while member:
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        header = build_info_record(name, date)
        entry = {"file": name, "n_records": 0, "n_bytes": len(header), "first_url": url}
        digest = hashlib.sha256(header)
        with whole_file(folder, name) as file:
            file.write(header)
            while member and (
                not entry["n_records"] or entry["n_bytes"] + len(member) <= max_bytes
            ):
                file.write(member)
                digest.update(member)
                entry.update(
                    n_records=entry["n_records"] + 1,
                    n_bytes=entry["n_bytes"] + len(member),
                    last_url=url,
                )
                url, member = next(members, (None, None))
        yield entry | {"sha256": digest.hexdigest()}
        file_index += 1


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, buffered_bytes, n_records = [], 0, 0
        with folder.open_input_stream(
            entry["file"], compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            for n_records, page in enumerate(
                parse_pages(gzip.GzipFile(fileobj=file, mode="rb")), 1
            ):
                pages.append(page)
                buffered_bytes += page["payload_bytes"] + _RECORD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if (n_records, folder.get_file_info(entry["file"]).size) != (
            entry["n_records"],
            entry["n_bytes"],
        ):
            raise ValueError(f"{entry['file']} is not the file that the manifest lists")
        yield pa.RecordBatch.from_pylist(pages, schema)
