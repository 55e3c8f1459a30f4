import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterpart.llm.components import connected_components
from counterpart.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    permutations,
    filter_candidates,
    shingle_sets,
    compute_signature,
)
from counterpart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from counterpart.operators.skew import HOT_ROWS_SETTING
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    with_colliding_columns,
    random_words,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows
from tests.support import settings as spark_settings

SCHEMA = "doc_id bigint, text string"


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1) if words else 0)
    }


def brute_force_group_duplicates(rows, shingle_size, threshold_percent):
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in component_ids.items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"x{rng.randrange(3)}"
    return edited


@pytest.fixture(scope="module")
def rows():
    """Build clusters straddling the similarity threshold, a chain of edits, exact duplicates and edge cases."""
    rng = random.Random(5)
    texts = []
    for _ in range(3):
        base = random_words(rng, 100)
        texts += [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(25)]
        texts += [apply_random_edits(rng, text, 1) for text in texts[-8:]]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    long_doc = random_words(rng, 30_000)
    boundary_doc = [f"w{i}" for i in range(22)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        boundary_doc,
        boundary_doc[:19],
        [*boundary_doc[:18], "z"],
        *[texts[3]] * 40,
    ]
    texts = [" ".join(text) for text in texts] + [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "conditions",
    [{}, LARGE_TABLE_SETTINGS | {HOT_ROWS_SETTING: 300}],
    ids=["small", "large"],
)
def test_groups_match_brute_force(spark, rows, conditions):
    with spark_settings(spark, conditions):
        groups_df = find_near_duplicates(
            create_small_df(spark, rows, SCHEMA), SimilarityConfig(3, 0.85)
        )
    assert_same_rows(groups_df, brute_force_group_duplicates(rows, 3, 85))


def test_deduplication_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rng = random.Random(6)
    base_words = random_words(rng, 200)
    other_text = " ".join(random_words(rng, 200))
    rows = [
        (5, " ".join(base_words)),
        (9, " ".join(apply_random_edits(rng, base_words, 2))),
        (None, other_text),
        (None, other_text),
        (2, "a"),
        (2, "b"),
    ]
    docs_df = with_colliding_columns(
        create_small_df(spark, [*rows, rows[0], (3, other_text)], SCHEMA),
        ["kept", "component_id"],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[0], rows[2], rows[3], (2, "b"), (3, other_text)]
    assert_same_rows(
        deduplicated_df.drop("unhashable"),
        [(*row, *COLLIDING_COLUMN_NAMES, "kept", "component_id") for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicates(create_small_df(spark, [], SCHEMA))
    assert (groups_df.columns, groups_df.collect()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        [],
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(7).sample(range(20_000), 20_000)
    star_nodes = range(30_000, 30_200)
    edges = [
        *zip(chain, chain[1:]),
        *((star_nodes[-1], node) for node in star_nodes),
        (-5, -5),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).table
    assert_same_rows(
        components_df,
        [(node, 0) for node in chain if node]
        + [(node, star_nodes[0]) for node in star_nodes[1:]],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbé\0 \n\x1c", max_size=40), min_size=2, max_size=4),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.binary()), shingle_size)
    ]
    unhashed = [get_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(8)
    config = SimilarityConfig()
    hash_pool = rng.integers(-(2**63), 2**63, 1000)
    hash_sets = [
        hash_pool,
        *(
            rng.choice(hash_pool, size, replace=False)
            for size in [800] * 500 + [500] * 500
        ),
    ]
    multipliers = permutations(config.n_hashes)
    signatures = np.array(
        [
            np.frombuffer(compute_signature(hashes, multipliers), SIGNATURE_TYPE)
            for hashes in hash_sets
        ]
    )
    assert sorted(
        filter_candidates(signatures, 0, np.arange(1, 1001), config.least_matches())
    ) == list(range(1, 501))
    assert (
        SimilarityConfig(miss_probability=0.1).least_matches() > config.least_matches()
    )


def test_rejects_signature_too_short_for_miss_probability():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, n_hashes=32)
