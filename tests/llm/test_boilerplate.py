import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from counterpart.llm.boilerplate import (
    drop_boilerplate,
    remove_boilerplate,
    find_frequent_lines,
)
from counterpart.llm.columns import WHITE_SPACE
from counterpart.runtime.workspace import create_small_df
from tests.llm.support import (
    assert_other_columns_pass_through,
    get_physical_plan,
    random_text,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, source string"


def brute_force_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(WHITE_SPACE) and site is not None:
                sites_by_line[line.strip(WHITE_SPACE)].add(site)
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(content_lines), site, len(lines) - len(
            content_lines
        )


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "Accept cookies\nFirst story\n\nOwn footer", "a"),
        (2, "Second story\n  Accept cookies\r\nOwn footer\n\nOwn footer", "a"),
        (3, "Accept cookies", "b"),
        (4, "Own footer\nAccept cookies\n", None),
    ]
    expected = [
        (1, "First story\n\nOwn footer", "a", 1),
        (2, "Second story\nOwn footer\n\nOwn footer", "a", 1),
        (3, "", "b", 1),
        (4, "Own footer\n", None, 1),
    ]
    assert_same_rows(
        remove_boilerplate(create_small_df(spark, rows, SCHEMA), min_sites=2), expected
    )


@pytest.mark.parametrize("clean", [remove_boilerplate, drop_boilerplate])
def test_removes_licence_lines_on_fewer_than_ten_sites(spark, data_root, clean):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    licence_pattern = "^(Released under the MIT License|This work is licensed under the GNU .* 3|All rights reserved)\\.$"

    def count_licence_lines(df):
        return (
            df.select(F.explode(F.split("text", "\n")).alias("line"))
            .filter(F.trim("line").rlike(licence_pattern))
            .count()
        )

    n_remaining = count_licence_lines(clean(docs))
    assert n_remaining == 0 < count_licence_lines(docs)


def test_removes_notice_on_five_sites_but_keeps_article_duplicated_on_nine(
    spark, any_size
):
    # The article and notices are synthetic.
    duplicates = [
        (i, "First part\nSecond part" + "\n" * i, f"site{i}") for i in range(9)
    ]
    stories = [
        (10 + i, f"Story {i}" + "\nRare notice" * (i < 4), f"site{i}") for i in range(5)
    ]
    docs = create_small_df(
        spark,
        [*duplicates, *((i, f"Notice\n{text}", site) for i, text, site in stories)],
        SCHEMA,
    )
    assert_same_rows(
        remove_boilerplate(docs),
        [*((*row, 0) for row in duplicates), *((*row, 1) for row in stories)],
    )


def test_avoids_shuffle_and_join_with_few_frequent_lines(spark):
    docs = create_small_df(
        spark, [(i, f"Menu\nStory {i}", str(i % 3)) for i in range(30)], SCHEMA
    )
    plan = get_physical_plan(remove_boilerplate(docs, min_sites=3))
    assert "Exchange" not in plan and "Join" not in plan


def test_keeps_one_intact_copy_of_document_with_only_frequent_lines(spark, any_size):
    article = "First part\n\nSecond part"
    duplicates = [
        (None, article, "a"),
        (7, article, "a"),
        (5, article, "b"),
        (5, article, "b"),
    ]
    unchanged_rows = [(1, None, "a"), (2, " \n", "b"), (None, "Second part", None)]
    docs = create_small_df(
        spark, [*duplicates, *unchanged_rows, (3, "First part\nOwn words", "c")], SCHEMA
    )
    expected = [
        (5, article, "b", 0),
        *((*row, 0) for row in unchanged_rows),
        (3, "Own words", "c", 1),
    ]
    assert_same_rows(drop_boilerplate(docs, min_sites=2), expected)


def test_edge_case_rows_match_brute_force(spark, any_size):
    rng = random.Random(1)
    line_pool = [random_text(rng, 10) for _ in range(60)] + ["", " \t"]
    sites = ["hot"] * 6 + [*"abcdefghijk", None]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))), rng.choice(sites))
        for i in range(150)
    ]
    rows += [
        (200, None, "a"),
        (201, "", "a"),
        (None, line_pool[0], None),
        (5, line_pool[1], "b"),
        *[rows[0]] * 70,
    ]
    rows.append((202, "\n".join(rng.choices(line_pool, k=30_000)), "hot"))
    assert_same_rows(
        remove_boilerplate(create_small_df(spark, rows, SCHEMA), min_sites=6),
        brute_force_remove_boilerplate(rows, 6),
    )


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    lines = spark.range(100, 900, 2).toDF("line")
    occurrences = lines.withColumn(
        "n", F.explode(F.sequence(F.lit(1), "line"))
    ).withColumn("site", F.xxhash64("line", "n"))
    frequent_lines = find_frequent_lines(
        occurrences.repartition(4), min_sites=300, sketch_bits=6
    ).collect()
    assert sorted(row.line for row in frequent_lines) == list(range(300, 900, 2))
    assert all(row.n_sites == row.line for row in frequent_lines if row.exact)
    assert any(row.n_sites != row.line for row in frequent_lines if not row.exact)


def test_preserves_other_columns_and_handles_empty_input(spark, any_size):
    docs = create_small_df(
        spark, [(i, f"Menu\nStory {i // 10}", str(i % 3)) for i in range(30)], SCHEMA
    )
    assert_other_columns_pass_through(
        lambda df: remove_boilerplate(df, min_sites=3), docs
    )
    assert remove_boilerplate(docs.limit(0)).collect() == []
