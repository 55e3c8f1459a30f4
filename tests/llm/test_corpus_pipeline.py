import random

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from counterpart.llm.queries import VOCABULARY_FILE
from counterpart.llm.vocabulary import vocabulary_path
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import random_text, with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
QUESTION = "Which made-up question of the benchmark has more than ten words in it?"
NOTICE = "This made-up notice stands on every site."


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@pytest.fixture
def tables(spark, tmp_path):
    create_small_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tables):
    rng = random.Random(15)
    clean_texts = [random_text(rng, 200) for _ in range(40)]
    rejected_texts = [
        None,
        "Too short",
        random_text(rng, 200).replace(" ", " | "),
        clean_texts[0],
        f"{clean_texts[1]} More.",
        f"{random_text(rng, 200)} {QUESTION}",
    ]
    duplicated_text = random_text(rng, 200)
    texts = (
        [f"{NOTICE}\n{text}" for text in clean_texts]
        + rejected_texts
        + [duplicated_text] * 12
    )
    create_documents_df(
        spark, [(i, text, "en", f"site{i % 12}") for i, text in enumerate(texts)]
    ).write.parquet(f"{tables}/documents.parquet")

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(VOCABULARY_FILE)
    )
    retained_docs = [
        *enumerate(clean_texts),
        (texts.index(duplicated_text), duplicated_text),
    ]
    expected = [
        (i, len(text), reference_tokenizer.encode(text).ids, True)
        for i, text in retained_docs
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, tables).select(
            "doc_id", "n_chars", "token_ids", "round_trip"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("tokenization", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tables, name, kept_ids
):
    rng = random.Random(16)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        *[(3, random_text(rng, 100), "en", None)] * 2,
    ]
    rows += [
        (4, random_text(rng, 50_000), None, "a"),
        (None, random_text(rng, 100), "en", "a"),
    ]
    docs = with_colliding_columns(
        create_documents_df(spark, rows),
        ["kept", "n_words", "n_removed_lines", "_removed"],
    )
    result = stage(spark, docs, tables)
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept_ids])
    assert name == "tokenization" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), tables).collect() == []
