import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterpart.llm import suffix_buckets
from counterpart.llm.arrays import merge_spans
from counterpart.llm.repeated_passages import remove_repeated_passages
from counterpart.llm.suffix_runs import anchor_bytes
from counterpart.llm.suffix_sort import multikey_quicksort
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import random_text, with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string"


def compute_removal_masks(texts, window):
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
    return masks


def brute_force_remove_passages(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, compute_removal_masks(texts, window)
    ):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


def bucket_runs_randomly(texts, window, n_splitters, rng):
    """Return the locally resolved spans and the suffix runs, bucketed by randomly sampled splitters."""
    bodies = pa.array(texts, pa.binary())
    keys = pa.array([index.to_bytes(16) for index in range(len(texts))], pa.binary())
    batch = pa.record_batch(
        {
            "text_key": keys,
            "body": bodies,
            "hashes": suffix_buckets.anchor_hashes(bodies, window),
        }
    )
    empty_batch = pa.RecordBatch.from_pylist([], suffix_buckets.RUN_SCHEMA)
    spans_and_runs = pa.concat_batches(
        [empty_batch, *suffix_buckets.cut_runs(window, [batch])]
    )
    runs = spans_and_runs.drop_null()
    sample_offsets = [
        rng.randrange(row["end"] - row["start"] - window + 1)
        for row in runs.to_pylist()
    ]
    [sample] = suffix_buckets.sample_keys(
        window, [runs.append_column("pick", pa.array(sample_offsets, pa.int64()))]
    )
    splitters = np.array(
        sorted(rng.sample(sample["key"].to_pylist(), min(len(runs), n_splitters))),
        np.bytes_,
    )
    return spans_and_runs.filter(spans_and_runs["lead"].is_null()), pa.concat_batches(
        list(suffix_buckets.bucket_runs(window, splitters, [runs]))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"\xff", b"ab", b"abcabcabd", b"0123456789" * 3])
        ).map(b"".join),
        min_size=1,
    ),
    st.integers(2, 50),
    st.integers(0, 30),
    st.integers(),
)
def test_finds_all_repeats_regardless_of_bucket_boundaries(
    texts, window, n_splitters, seed
):
    resolved_spans, bucketed_runs = bucket_runs_randomly(
        texts, window, n_splitters, random.Random(seed)
    )
    anchors = [
        row["context"][row["lead"] :][: anchor_bytes(window)]
        for row in bucketed_runs.to_pylist()
    ]
    sorted_runs = bucketed_runs.append_column(
        "anchor", pa.array(anchors, pa.binary())
    ).sort_by([("bucket", "ascending"), ("anchor", "ascending")])
    span_batches = suffix_buckets.compare_runs(
        window,
        [sorted_runs[start : start + 7] for start in range(0, len(sorted_runs), 7)],
    )
    masks = [bytearray(len(text)) for text in texts]
    for span in pa.concat_batches([resolved_spans, *span_batches]).to_pylist():
        masks[int.from_bytes(span["text_key"])][span["start"] : span["end"]] = b"\1" * (
            span["end"] - span["start"]
        )
    assert masks == compute_removal_masks(texts, window)


def test_long_periodic_text_is_resolved_in_chunks_with_minimal_shuffle():
    resolved_spans, bucketed_runs = bucket_runs_randomly(
        [b"la " * 500_000], 200, 0, random.Random(0)
    )
    spans = merge_spans(
        resolved_spans["start"].to_numpy(), resolved_spans["end"].to_numpy()
    )
    assert (
        np.ravel(spans).tolist() == [0, 1_500_000]
        and bucketed_runs["context"].nbytes < 1_500_000 / 100
    )


def test_bucketing_does_not_leak_arrow_memory():
    texts = [random.Random(0).randbytes(100_000)]
    allocated_before = pa.total_allocated_bytes()
    bucket_runs_randomly(texts, 200, 5, random.Random(0))
    assert pa.total_allocated_bytes() <= allocated_before


def test_hot_anchor_is_distributed_across_buckets():
    rng = random.Random(13)
    texts = [rng.randbytes(100) + bytes(32) + rng.randbytes(100) for _ in range(2000)]
    _, bucketed_runs = bucket_runs_randomly(texts, 200, 50, rng)
    bucket_sizes = np.bincount(
        bucketed_runs["bucket"],
        bucketed_runs["end"].to_numpy() - bucketed_runs["start"].to_numpy() - 199,
    )
    assert (
        len({row["context"][row["lead"] :][:32] for row in bucketed_runs.to_pylist()})
        == 1
    )
    assert bucket_sizes.max() < 0.2 * bucket_sizes.sum()


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=100, max_size=200).map(bytes),
    st.integers(1, 100),
)
def test_multikey_quicksort_matches_builtin_sort(data, length):
    starts = np.arange(len(data) - length + 1)
    order, equals_previous = multikey_quicksort(
        np.frombuffer(data, np.uint8), starts, np.full(len(starts), length), starts % 2
    )
    keys = [(start % 2, data[start : start + length]) for start in order]
    assert keys == sorted(keys) and sorted(order) == starts.tolist()
    assert equals_previous.tolist() == [
        False,
        *(a == b for a, b in zip(keys, keys[1:])),
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(14)
    passage = random_text(rng, 80)
    line = random_text(rng, 20)
    long_text = random_text(rng, 30_000)
    min_passage = "".join(rng.choices("abcdefgh", k=200))
    too_short = "".join(rng.choices("abcdefgh", k=199))
    texts = [
        f"{random_text(rng, 30)} {passage[: rng.randint(150, 400)]} {random_text(rng, 30)} {line}"
        for _ in range(60)
    ]
    texts += [
        f"1{min_passage}2",
        f"3{min_passage}4",
        f"5{too_short}6",
        f"7{too_short}8",
        too_short,
        too_short,
        min_passage[:100],
        min_passage[100:],
    ]
    texts += [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "la é " * 20_000,
        long_text + long_text[70_000:70_300],
        f"{long_text[:300]}é",
        f"{long_text[:300]}è",
    ]
    return [
        *enumerate(texts),
        (None, random_text(rng, 50)),
        (0, random_text(rng, 50)),
        *[(500, random_text(rng, 50))] * 2,
        (501, texts[1]),
    ]


def test_edge_cases_match_brute_force(spark, rows, any_size):
    docs_df = with_colliding_columns(
        create_small_df(spark, rows, SCHEMA).repartition(5),
        ["kept_bytes", "holder", "body"],
    )
    deduplicated_df = remove_repeated_passages(docs_df, bucket_suffixes=500)
    assert deduplicated_df.columns == [*docs_df.columns, "removed_spans"]
    assert_same_rows(
        deduplicated_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_remove_passages(rows, 200),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_small_df(spark, [], SCHEMA)).collect() == []
