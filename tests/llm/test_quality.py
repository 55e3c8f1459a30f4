import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterpart.llm.quality import drop_low_quality, evaluate_quality
from counterpart.llm.robust_covariance import chi_square_quantile, fit_mcd
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import assert_no_python_udfs, random_text, with_colliding_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("ab🙂É#|<   \n\n\t\r\x0b\x1c\xa0", k=rng.randint(0, 400)))
        for _ in range(100)
    ]
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts += [
        None,
        "",
        "a b",
        "a a a a",
        "ab c d a bc d",
        half_repeated,
        random_text(rng, 200_000),
        "la " * 50_000,
    ]
    rows = [(i or None, text, None, None) for i, text in enumerate(texts + texts[:3])]
    scored_df = evaluate_quality(create_small_df(spark, rows, SCHEMA))
    assert_no_python_udfs(scored_df)
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        [(row[0], *compute_base_statistics(row[1])) for row in rows],
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_mcd_recovers_center_and_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(10)
    covariance = np.array([[400.0, 360, 0], [360, 400, 0], [0, 0, 100]])
    points_by_group = {
        1: rng.multivariate_normal([0, 0, 0], covariance, 4000),
        3: rng.normal(size=(5, 3)),
    }
    points_by_group[2] = np.vstack(
        [points_by_group[1] + 500, rng.normal([540, 460, 500], 2, (2000, 3))]
    )
    rows = [
        (group, point.tolist())
        for group, points in points_by_group.items()
        for point in points
    ]
    models = {
        row.group: row
        for row in fit_mcd(
            create_small_df(spark, rows, "group bigint, point array<double>"), 3, 30
        ).table.collect()
    }
    assert set(models) == {1, 2}
    for group, center in ((1, 0), (2, 500)):
        estimate = np.linalg.inv(np.reshape(models[group].precision, (3, 3)))
        assert models[group].center == pytest.approx([center] * 3, abs=2)
        assert estimate == pytest.approx(covariance, rel=0.2, abs=15)
        assert models[group].log_determinant == pytest.approx(
            np.linalg.slogdet(estimate)[1]
        )


def test_drops_low_quality_documents_using_per_source_baselines(spark, any_size):
    # The texts are synthetic, and some are deliberately corrupted.
    rng = random.Random(11)
    clean_rows = [(random_text(rng, 120), "en", "news") for _ in range(70)] + [
        (random_text(rng, 120), "en", "tiny")
    ]
    clean_rows += [
        (random_text(rng, 120).upper(), "en", "telegrams") for _ in range(35)
    ] + [(random_text(rng, 120), None, None)]
    low_quality_rows = [
        (random_text(rng, 120).upper(), "en", "news"),
        (random_text(rng, 120).replace(" ", " | "), "en", "tiny"),
    ]
    low_quality_rows += [
        (random_text(rng, 120).replace(" ", "### "), "en", "news")
    ] * 35 + [(None, "en", "news"), ("Short", "xx", None)]
    docs_df = with_colliding_columns(
        create_small_df(
            spark,
            [(i, *row) for i, row in enumerate(clean_rows + low_quality_rows)],
            SCHEMA,
        ),
        ["kept"],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_rows))
    )


def test_predictions_match_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(str(data_root / f"sf0.01/{name}.parquet"))
        for name in ("documents", "labels")
    )
    scored_df = (
        evaluate_quality(docs_df).filter("n_words >= 50").join(labels_df, "doc_id")
    )
    retention_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_handles_inputs_too_small_to_fit_model(spark):
    docs_df = create_small_df(
        spark,
        [(1, random_text(random.Random(12), 100), "en", "a"), (2, "", "en", "a")],
        SCHEMA,
    )
    assert_same_rows(
        evaluate_quality(docs_df).select("doc_id", "distance", "kept"),
        [(1, None, True), (2, None, False)],
    )
    assert evaluate_quality(docs_df.limit(0)).collect() == []


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 3) == pytest.approx(2.366, abs=1e-3)
