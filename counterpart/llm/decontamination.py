"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton holds the word n-grams (windows) of all items,
so a document is scanned once, without a shuffle, regardless of the number of items.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.names import column, unique_column_name
from counterpart.llm.arrays import merge_spans
from counterpart.llm.columns import fingerprint, total_length, utf8_or_empty
from counterpart.llm.lookup import Lookup
from counterpart.runtime.workspace import persist_with_metrics

# An automaton uses about 400 bytes of memory per byte of benchmark items.
DEFAULT_ITEM_BYTES = 1 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "start_word", "end_word")]
)
_FINDING_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_item_bytes: int = DEFAULT_ITEM_BYTES,
) -> DataFrame:
    """Annotate documents with matches of ``window_words`` consecutive words of an item, or all of a shorter item.

    ``item_texts`` names the benchmark's text columns, such as question and answer. The added columns are
    ``n_words``, ``n_hit`` (matched word count), ``contaminated``, ``item_ids`` (distinct, sorted as strings) and
    ``hit_spans``: runs of matched words as half-open ranges, in both code points and words of the original text.

    Documents and items that are null or contain no words never match. An item with a null id can match but is omitted
    from ``item_ids``. Rows are scanned independently, so duplicate documents get identical results, and duplicate
    items have no effect. A benchmark over ``max_item_bytes`` is split across several automata, with one scan each.
    """
    finding_col = unique_column_name(docs, "_finding")
    finding = F.col(finding_col)
    output_columns = {
        "n_words": finding["n_words"],
        "n_hit": total_length(finding["spans"], "start_word", "end_word"),
        "contaminated": F.size(finding["spans"]) > 0,
        "item_ids": finding["item_ids"],
        "hit_spans": finding["spans"],
    }
    batches = _iter_item_batches(benchmark, item_id, item_texts, max_item_bytes)
    return (
        _with_findings(docs, utf8_or_empty(text), batches, window_words, finding_col)
        .withColumns(output_columns)
        .drop(finding_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_item_bytes: int = DEFAULT_ITEM_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, preserving the input schema."""
    finding_col = unique_column_name(docs, "_finding")
    batches = _iter_item_batches(benchmark, item_id, item_texts, max_item_bytes)
    scanned_df = _with_findings(
        docs, utf8_or_empty(text), batches, window_words, finding_col
    )
    return scanned_df.where(F.size(F.col(finding_col)["spans"]) == 0).drop(finding_col)


def _iter_item_batches(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], max_bytes: int
) -> Iterator[list]:
    """Yield distinct (id, text) rows in batches of about ``max_bytes``, collecting one batch at a time."""
    texts = F.explode(F.array(*map(utf8_or_empty, item_texts)))
    items_df = benchmark.select(
        column(item_id).cast("string").alias("id"), texts.alias("text")
    ).distinct()
    items_df, metrics = persist_with_metrics(
        items_df, {"size": F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))}
    )
    n_batches = max(1, math.ceil((metrics["size"] or 0) / max_bytes))
    for batch_index in range(n_batches):
        yield items_df.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_batches)) == batch_index
        ).collect()


def _with_findings(
    docs: DataFrame,
    text_bytes: Column,
    batches: Iterator[list],
    window_words: int,
    finding_col: str,
) -> DataFrame:
    """Scan the documents once per item batch, accumulating the findings in ``finding_col``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")

    def scan(df: DataFrame, items: list, prior_finding: Column) -> DataFrame:
        broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(items, window_words)
        )

        @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
        def scan_texts(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
            findings = [
                _scan(*broadcast_automaton.value, text.as_py(), prior)
                for text, prior in zip(texts, prior_findings.to_pylist())
            ]
            return pa.array(findings, _FINDING_TYPE)

        return df.withColumn(
            finding_col, evaluate_once(scan_texts(text_bytes, prior_finding))
        )

    scanned_df = scan(
        docs, next(batches), F.lit(None).cast(from_arrow_type(_FINDING_TYPE))
    )
    for items in batches:
        matched_df = scanned_df.where(F.size(F.col(finding_col)["spans"]) > 0).select(
            fingerprint(text_bytes).alias("key"), finding_col
        )
        findings_lookup = Lookup(
            matched_df.groupBy("key").agg(F.first(finding_col).alias("finding")), "key"
        )
        scanned_df = scan(
            findings_lookup.attach(docs, fingerprint(text_bytes), finding_col),
            items,
            F.col(finding_col)["finding"],
        )
    return scanned_df


def _build_automaton(
    items: Iterable[tuple], window_words: int
) -> tuple[ahocorasick.Automaton, list[tuple]]:
    """Build an automaton and the list its values index into, which holds each window's word count and item ids.

    Each window is padded with a space on both sides, so it only matches whole words.
    """
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(_NORMALIZATION_TABLE).split()
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            ids_by_window[
                b" ".join([b"", *words[start : start + window_words], b""])
            ].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, window in enumerate(ids_by_window):
        automaton.add_word(window.decode("latin-1"), index)
    automaton.make_automaton()
    return automaton, [
        (window.count(b" ") - 1, ids - {None}) for window, ids in ids_by_window.items()
    ]


def _scan(
    automaton: ahocorasick.Automaton,
    windows: list[tuple],
    text: bytes,
    prior_finding: dict | None,
) -> dict:
    padded = np.frombuffer(b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8)
    in_word = padded != ord(" ")
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    normalized = padded[keep_mask]
    n_words = len(normalized) - np.count_nonzero(in_word) - 1
    matches = np.fromiter(
        automaton.iter(normalized.tobytes().decode("latin-1")) if windows else (),
        (np.int64, 2),
    )
    if not len(matches):
        return prior_finding or {"n_words": n_words, "item_ids": [], "spans": []}

    prior_finding = prior_finding or {"item_ids": [], "spans": []}
    window_indices, inverse = np.unique(matches[:, 1], return_inverse=True)
    lengths, item_id_sets = zip(*(windows[index] for index in window_indices))
    ends = np.searchsorted(np.flatnonzero(normalized == ord(" ")), matches[:, 0])
    prior_spans = np.array(
        [(span["start_word"], span["end_word"]) for span in prior_finding["spans"]],
        np.int64,
    ).reshape(-1, 2)
    starts, ends = merge_spans(
        np.append(ends - np.array(lengths)[inverse], prior_spans[:, 0]),
        np.append(ends, prior_spans[:, 1]),
    )

    # Find the alternating start and end byte offsets of the words, then convert them to code point offsets.
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    bounds = np.searchsorted(
        char_offsets, [word_boundaries[2 * starts], word_boundaries[2 * ends - 1]]
    )
    spans = [
        dict(zip(_SPAN_TYPE.names, span))
        for span in np.vstack([bounds, starts, ends]).T.tolist()
    ]
    return {
        "n_words": n_words,
        "item_ids": sorted(set(prior_finding["item_ids"]).union(*item_id_sets)),
        "spans": spans,
    }
