import random
import re
import string

import pytest

from counterpart.llm.decontamination import drop_contaminated, find_contamination
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import (
    assert_other_columns_pass_through,
    get_physical_plan,
    random_text,
    random_words,
)
from tests.support import assert_same_rows

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def brute_force_find_contamination(docs, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(len(words), start + ngram_size) + 1):
                if words[start:end] in ngram_index:
                    hit_positions.update(range(start, end))
                    matched_ids |= ngram_index[words[start:end]]
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("max_item_bytes", [1 << 20, 1200])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, max_item_bytes
):
    rng = random.Random(2)
    items = [(i, " ".join(random_words(rng, rng.randint(3, 30)))) for i in range(25)]
    items += [
        (30, None),
        (31, " ... "),
        (None, "Nameless item"),
        (100, items[2][1]),
        items[3],
        (32, "la la"),
    ]
    docs = [
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (None, "NAMELESS-item"),
        (-4, "la " * 20_000),
        (-5, "xla la\0x"),
    ]
    for doc_id in range(80):
        passage = rng.choice(items[:25])[1].split()[rng.randint(0, 4) :][
            : rng.randint(5, 30)
        ]
        perturbed = "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", "_"])
            for word in passage
        )
        docs.append(
            (
                doc_id,
                f"{random_text(rng, 20)} {perturbed if doc_id % 2 else ' '.join(passage)} {items[doc_id % 9][1]}",
            )
        )
    docs += docs[-2:]
    result_df = find_contamination(
        create_small_df(spark, docs, DOCS),
        create_small_df(spark, items, ITEMS),
        max_item_bytes=max_item_bytes,
    )
    assert_same_rows(
        result_df.drop("text", "hit_spans"),
        brute_force_find_contamination(docs, items, 10),
    )


def test_hit_spans_use_original_text_offsets_for_questions_and_answers(spark):
    items_df = create_small_df(
        spark,
        [("q1", "Where is café Zoé?", "near the 🏛 hall")],
        "name string, q string, a string",
    )
    text = "«Ünrelated» -- WHERE... is\ncafé   zoé!! 🙂 Near the 🏛 hall"
    result_df = find_contamination(
        create_small_df(spark, [(1, text)], DOCS),
        items_df,
        item_id="name",
        item_texts=["q", "a"],
    )
    row = result_df.first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHERE... is\ncafé   zoé",
        "Near the 🏛 hall",
    ]
    assert row.item_ids == ["q1"]


def test_drop_contaminated_scans_once_without_shuffle(spark):
    docs_df = create_small_df(
        spark, [(1, "a secret answer"), (2, "no secrets"), (3, None)], DOCS
    )
    clean_df = drop_contaminated(
        docs_df, create_small_df(spark, [(1, "Secret")], ITEMS)
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert_same_rows(clean_df, [(2, "no secrets"), (3, None)])


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    docs_df = create_small_df(spark, [(1, "a b"), (2, "c")], DOCS)
    items_df = create_small_df(spark, [(1, "b")], ITEMS)
    assert_other_columns_pass_through(
        lambda df: find_contamination(df, items_df), docs_df
    )
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert_same_rows(
        find_contamination(docs_df, items_df.limit(0)).select("n_words", "n_hit"),
        [(2, 0), (1, 0)],
    )
