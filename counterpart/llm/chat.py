"""Format DataFrames of chat turns as training texts with loss masks, using any chat template."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from counterpart.functions.names import column
from counterpart.llm.chat_template import (
    BRACKETS,
    ChatTemplate,
    parse_brackets,
    render_with_spans,
    unescape_controls,
)
from counterpart.llm.columns import text_or_empty
from counterpart.llm.lookup import Lookup
from counterpart.operators.ordering import with_running_sums
from counterpart.operators.skew import find_hot_keys
from counterpart.runtime.workspace import materialize, get_shuffle_partitions

_OFFSETS = dict.fromkeys(("start", "end", "text_start", "text_end"), pa.int64())
_SPAN_TYPE = pa.struct({"role": pa.string(), **_OFFSETS, "loss": pa.bool_()})
_EXAMPLE_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "rewritten_at": pa.int32(),
    }
)
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_ROWS_PER_BATCH = 1000


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKETS,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 512,
    segment_bytes: int = 4 << 20,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build training examples: ``conv_id``, ``segment``, ``is_whole``, ``formatted``, ``spans`` and ``rewritten_at``.

    Each span has a turn's ``role``, the offsets from :func:`render_with_spans`, and a ``loss`` flag for whether its
    text counts toward the loss. A conversation becomes a single example unless it exceeds ``segment_turns`` or about
    ``segment_bytes``, in which case it is split into segments with increasing numbers. Each segment is rendered
    independently, with earlier turns as context, and contains only the text it appends, so concatenating the segments
    reproduces the full rendering. Offsets are relative to the segment start. If the template rewrites earlier output,
    the conversation stays a single example regardless of size.

    Turns are sorted by turn number (nulls first), then by role and text. Duplicate rows are kept. A null role or text
    is treated as an empty string, and rows with a null conversation id form one conversation.
    """
    turns_df = turns.select(
        column(conv_id).alias("conv_id"),
        column(turn).alias("turn"),
        F.make_valid_utf8(text_or_empty(role)).alias("role"),
        F.make_valid_utf8(text_or_empty(text)).alias("text"),
    )
    # Weight the turns so that reaching either the turn limit or the byte limit fills a segment.
    weight = F.greatest(
        F.octet_length("text").cast("long") * segment_turns, F.lit(segment_bytes)
    )
    capacity = segment_turns * segment_bytes
    join_key = F.xxhash64("conv_id")

    def build_example(messages: list[dict], n_context: int) -> dict:
        rendered = render_with_spans(
            template,
            [(message["role"], message["text"]) for message in messages],
            n_context,
        )
        for message, span in zip(messages[n_context:], rendered["spans"]):
            span.update(
                role=message["role"],
                loss=message["role"] in loss_roles and "text_start" in span,
            )
        return rendered

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def render_segments(turn_lists: pa.Array, n_context: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_example(messages.as_py(), count.as_py())
                for messages, count in zip(turn_lists, n_context)
            ],
            _EXAMPLE_TYPE,
        )

    def render(segments_df: DataFrame) -> DataFrame:
        examples_df = segments_df.withColumn(
            "example", render_segments("turns", "n_earlier")
        )
        return examples_df.select("conv_id", "segment", "is_whole", "example.*")

    def render_unsegmented(df: DataFrame) -> DataFrame:
        constants = {
            "segment": F.lit(0).cast("long"),
            "is_whole": F.lit(True),
            "n_earlier": F.lit(0),
        }
        return render(
            df.groupBy("conv_id").agg(_collect_sorted_turns()).withColumns(constants)
        )

    sizes_df = turns_df.groupBy(join_key.alias("key")).agg(
        F.sum(weight).alias("filled")
    )
    oversized_keys = Lookup(
        sizes_df.where(F.col("filled") > capacity).select("key"), "key"
    )
    if not oversized_keys.n_rows:
        return render_unsegmented(turns_df)
    oversized_df = oversized_keys.matching(turns_df, join_key, "found").drop("found")
    segmented_df = materialize(
        render(_build_segments(oversized_df, weight, capacity, template.is_local))
    )
    rewritten_keys = Lookup(
        segmented_df.where(F.isnotnull("rewritten_at"))
        .select(join_key.alias("key"))
        .distinct(),
        "key",
    )
    unsegmented_df = oversized_keys.without(turns_df, join_key)
    if rewritten_keys.n_rows:
        unsegmented_df = unsegmented_df.unionByName(
            rewritten_keys.matching(turns_df, join_key, "found").drop("found")
        )
        segmented_df = rewritten_keys.without(segmented_df, join_key)
    return render_unsegmented(unsegmented_df).unionByName(segmented_df)


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _build_segments(
    df: DataFrame, weight: Column, capacity: int, is_local: bool
) -> DataFrame:
    """Collect each segment's ``turns``, prefixed with ``n_earlier`` context turns.

    The context is all preceding turns, or only the previous turn for a local template.
    """
    cumulative_df = with_running_sums(
        df,
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        {"filled": weight},
        find_hot_keys(df, ["conv_id"]),
    )
    turn_segment = F.floor((F.col("filled") - weight) / capacity)
    last_context_segment = F.floor(
        F.col("filled" if is_local else "filled_total") / capacity
    )
    exploded_df = cumulative_df.withColumn(
        "segment", F.explode(F.sequence(turn_segment, last_context_segment))
    )
    is_whole = (
        (F.sum(weight) == F.max("filled_total")) & (F.max(turn_segment) == 0)
    ).alias("is_whole")
    # Rendering costs far more than the data size suggests, so fix the partition count to prevent AQE coalescing.
    return (
        exploded_df.repartition(
            get_shuffle_partitions(df.sparkSession), "conv_id", "segment"
        )
        .groupBy("conv_id", "segment")
        .agg(
            is_whole,
            _collect_sorted_turns(),
            F.count_if(turn_segment < F.col("segment")).alias("n_earlier"),
        )
        .where(F.size("turns") > F.col("n_earlier"))
    )


def audit_conversations(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with :data:`BRACKETS` and compute checksums for verifying the turns and loss mask.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text that counts toward the loss), and ``formatted_chars``.
    Only multi-segment conversations are shuffled, so that their segments can be hashed incrementally in order.
    """
    schema = pa.schema(
        {"conv_id": to_arrow_type(examples.schema["conv_id"].dataType), **_AUDIT_FIELDS}
    )

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment.as_py() for batch in batches for segment in batch.to_struct_array()
        )
        audits = (
            {"conv_id": key, **_audit_segments(group)}
            for key, group in groupby(segments, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(audits, _ROWS_PER_BATCH)
        )

    segmented_df = (
        examples.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    unsegmented_audit_df, segmented_audit_df = (
        df.select("conv_id", "formatted", "spans").mapInArrow(
            audit_partition, from_arrow_schema(schema)
        )
        for df in (examples.where("is_whole"), segmented_df)
    )
    return unsegmented_audit_df.union(segmented_audit_df)


def _audit_segments(segments: Iterable[dict]) -> dict:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for segment in segments:
        formatted = segment["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse_brackets(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in filter(itemgetter("loss"), segment["spans"]):
            text = unescape_controls(formatted[span["text_start"] : span["text_end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return dict(
        zip(
            _AUDIT_FIELDS,
            (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            ),
        )
    )
