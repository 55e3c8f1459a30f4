"""End-to-end tests for directory comparison jobs and their reports and verdicts. All file contents are synthetic."""

import io
import json
import random
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from counterpart import (
    compare_directories,
    compare_directories_by_key,
    resume_comparison,
)
from counterpart.cli import main
from counterpart.operators.intake import ParsedArchive
from counterpart.operators.skew import HOT_ROWS_SETTING
from counterpart.plans import datasets, directories, resumable, tables
from counterpart.plans.loading import load_side, read_loaded_table
from counterpart.runtime.workspace import create_small_df
from counterpart.sources import reports
from counterpart.sources.archive import (
    ARCHIVE_SCHEMA,
    capture_lines,
    get_first_lines,
    restore_files,
)
from counterpart.sources.delimited import DelimitedFiles, inspect_sides
from counterpart.sources.manifest import (
    ManifestEntry,
    read_manifest_file,
    write_manifest_file,
)
from tests.support import assert_same_rows, settings, write_files, read_output_lines

FILES = {
    "conf/properties": "keys~name~delimiter~header\r\nid~same~,~true\r\nID, day~cells~;~true\r\n_c0~keys~\\t~false\r\n"
    "id~absent~,~true\r\nid~../two/same~,~true\r\n",
    "one/same/part-0": "id,name\n1,ann\n2,\n",
    "two/same/part-0": "id,name\r\n2,NULL\r\n",
    "two/same/part-1": "\nid,name\n1,ANN\n1,too,long\n",
    "two/same/stale-part-0": "id,name\n9,old\n",
    "one/cells/part-0": 'id;day;total;due;note\n1;2024-01-05;80.924;2024-02-01;" a;b"\n2;;1;2024-02-01;x\n',
    "two/cells/part-0": "id;day;total;due;note\n2;;1.01;;X\n1;2024-01-05;88.42;2024-02-02 10:00:00;b \n",
    "one/keys/part-0": "1\ta\n\tb\n2\tc\n2\tc\n",
    "two/keys/part-0": "",
    "two/keys/part-1": "1\ta\n",
}
VERDICTS = [
    ("same", "MATCH", 2, 2, 0, None, None),
    ("cells", "MISMATCH", 2, 2, 4, None, None),
    ("keys", "COUNT_MISMATCH", 4, 1, None, 3, 0),
    ("absent", "ERROR", None, None, None, None, None),
    ("../two/same", "ERROR", None, None, None, None, None),
]
REPORTS = {
    "cells": [
        '"due~1|2024-01-05 00:00:00.0~1~2024-02-01~2024-02-02"',
        '"due~2|null~1~null~2024-02-01"',
        '"note~1|2024-01-05 00:00:00.0~1~b ~ a;b"',
        '"total~1|2024-01-05 00:00:00.0~1~88.42~80.92"',
    ],
    "keys_notFoundRecordsInFile1": [],
    "keys_notFoundRecordsInFile2": ['""', "2", "2"],
}


@pytest.fixture
def paths(tmp_path) -> list[str]:
    write_files(tmp_path, FILES)
    return [str(tmp_path / name) for name in ("one", "two", "out", "conf")]


def read_reports(output_dir: Path) -> dict[str, list[str]]:
    return {
        folder.name: read_output_lines(folder)
        for folder in output_dir.iterdir()
        if not folder.name.startswith("_")
    }


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_compare_directories_writes_reports_and_prints_verdicts(
    spark, paths, tmp_path, capsys
):
    assert_same_rows(compare_directories(spark, *paths).drop("note"), VERDICTS)
    assert read_reports(tmp_path / "out") == REPORTS
    stdout = capsys.readouterr().out
    assert (
        "same: MATCH" in stdout
        and "absent: ERROR (NO_FILES)" in stdout
        and "~88.42~80.92" in stdout
    )


def test_existing_report_is_preserved_and_fails_only_its_dataset(
    spark, paths, tmp_path
):
    write_files(tmp_path, {"out/cells/part-0": "precious\n"})
    verdicts = {
        row.dataset: row for row in compare_directories(spark, *paths).collect()
    }
    assert (
        verdicts["cells"].status == "ERROR"
        and "exists already" in verdicts["cells"].note
    )
    assert read_reports(tmp_path / "out") == REPORTS | {"cells": ["precious"]}


def test_unreadable_file_fails_only_its_dataset(spark, paths, tmp_path):
    write_files(tmp_path, {"two/same/part-2.gz": "deliberately not gzip"})
    verdicts_df = compare_directories(spark, *paths).drop("note")
    assert_same_rows(
        verdicts_df, [("same", "ERROR", None, None, None, None, None), *VERDICTS[1:]]
    )


def test_compare_by_key_writes_cell_diffs_and_unmatched_keys(spark, paths, tmp_path):
    verdicts = {
        row.dataset: row[1:-1]
        for row in compare_directories_by_key(spark, *paths).collect()
    }
    assert verdicts["same"] == ("MATCH", 2, 0, 0, 0, 0)
    assert verdicts["cells"] == ("MISMATCH", 1, 1, 1, 1, 3)
    report_df = spark.read.parquet(str(tmp_path / "out" / "cells")).select(
        "kind", "key", "column_name"
    )
    cell_diffs = [
        ("CELL", "1|2024-01-05 00:00:00.0", name) for name in ("total", "due", "note")
    ]
    assert_same_rows(
        report_df,
        [*cell_diffs, ("ONLY_LEFT", "2|null", None), ("ONLY_RIGHT", "2|null", None)],
    )


def test_resume_completes_interrupted_run_and_is_idempotent(
    spark, paths, tmp_path, monkeypatch
):
    def interrupt_missing_keys_write(outcome, output):
        if outcome.verdict.status == "COUNT_MISMATCH":
            write_files(tmp_path, {"out/keys_notFoundRecordsInFile2/part-0": "2\n"})
            raise KeyboardInterrupt
        directories.write_reports(outcome, output)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(resumable, "write_reports", interrupt_missing_keys_write)
        resume_comparison(spark, *paths, parallelism=1)
    first_run_mtimes = get_modification_times(tmp_path / "out" / "cells")

    verdicts = resume_comparison(spark, *paths).collect()
    assert_same_rows([row[:7] for row in verdicts], VERDICTS)
    run_by_dataset = {row.dataset: row.finished_in_run for row in verdicts}
    assert (
        run_by_dataset["same"],
        run_by_dataset["cells"],
        run_by_dataset["keys"],
    ) == (1, 1, 2)
    assert read_reports(tmp_path / "out") == REPORTS
    assert get_modification_times(tmp_path / "out" / "cells") == first_run_mtimes

    final_mtimes = get_modification_times(tmp_path / "out")
    assert_same_rows(resume_comparison(spark, *paths), verdicts)
    assert get_modification_times(tmp_path / "out") == final_mtimes


def test_resume_retries_failed_datasets(spark, paths, monkeypatch):
    def simulate_storage_outage(outcome, output):
        if outcome.reports:
            raise OSError("storage is away")

    with monkeypatch.context() as patch:
        patch.setattr(resumable, "write_reports", simulate_storage_outage)
        unfinished_df = resume_comparison(spark, *paths).filter(
            "finished_in_run IS NULL"
        )
        assert_same_rows(
            unfinished_df.select("dataset", "status"),
            [("cells", "ERROR"), ("keys", "ERROR")],
        )
    assert_same_rows(
        resume_comparison(spark, *paths).drop("finished_in_run", "note"), VERDICTS
    )


@pytest.mark.parametrize("width", [1, 3])
def test_arbitrary_keys_round_trip_through_report(spark, tmp_path, width):
    rng = random.Random(width)
    keys = [
        [
            "".join(rng.choices('a "\\|#\t~é', k=rng.randrange(5))) or None
            for _ in range(width)
        ]
        for _ in range(3000)
    ]
    key_columns = [f"k{i}" for i in range(width)]
    df = create_small_df(
        spark, keys, ", ".join(f"{name} string" for name in key_columns)
    )
    reports.write_report(
        reports.format_key_columns(df, key_columns), str(tmp_path / "report")
    )
    expected = [("|".join(value or "" for value in key),) for key in keys]
    assert_same_rows(
        reports.read_report(spark, str(tmp_path / "report"), width), expected
    )


def test_archive_round_trips_through_restore_and_capture(spark, tmp_path):
    rows = [
        (dataset, side, name, line_no, f"line {line_no}" if line_no % 50 else "")
        for dataset, side, name in [
            ("a b", 1, "part-0"),
            ("a b", 2, "notes+1%.txt"),
            ("c=d", 2, "part-0"),
        ]
        for line_no in range(1, 2001)
    ]
    restored = restore_files(
        create_small_df(spark, rows[::-1], ARCHIVE_SCHEMA), str(tmp_path), []
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert_same_rows(capture_lines(spark, restored.root1, restored.root2), rows)


def test_get_first_lines_skips_leading_blank_lines(spark):
    files = {"prompt": ["a", "b"], "late": [" "] * 40 + ["c", "d"], "blank": ["", "\t"]}
    rows = [
        ("d", 1, name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    first_lines_df = get_first_lines(create_small_df(spark, rows, ARCHIVE_SCHEMA))
    assert_same_rows(
        first_lines_df, [("d", 1, "prompt", 1, "a"), ("d", 1, "late", 41, "c")]
    )


def test_restore_sanitizes_file_names_and_prevents_path_traversal(spark, tmp_path):
    rows = [(dataset, 1, "part-0", 1, "x") for dataset in ("fine", "../../escaped", "")]
    rows += [
        ("fine", 1, name, 1, name)
        for name in ("log 10:00", ".part-0.crc", "part-1/../../up", "part-2.gz")
    ]
    restore_files(
        create_small_df(spark, rows, ARCHIVE_SCHEMA), str(tmp_path / "restored"), []
    )
    assert [path.name for path in tmp_path.iterdir()] == ["restored"]
    [folder] = (tmp_path / "restored" / "root1").iterdir()
    assert [path.read_text() for path in sorted(folder.glob("part-*"))] == [
        "x\n",
        "part-1/../../up\n",
        "part-2.gz\n",
    ]
    assert len(list(folder.iterdir())) == 5


@pytest.mark.parametrize("lines_per_piece", [3, 1000])
def test_record_counts_match_archive_regardless_of_file_names(
    spark, tmp_path, lines_per_piece
):
    files = {
        (side, "part-0"): ["id,v", *(f"{i},a" for i in range(7))] for side in (1, 2)
    }
    files |= {(side, "part-0.1"): ["id,v", "7,a"] for side in (1, 2)} | {
        (2, "part-2024-01-01T10:00"): ["id,v", "8,a"]
    }
    rows = [
        ("d", *file, *line)
        for file, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    manifest_df = create_small_df(
        spark, [(1, "header"), (2, "id~d~,~true")], "line_no bigint, line string"
    )
    inputs = restore_files(
        create_small_df(spark, rows, ARCHIVE_SCHEMA),
        str(tmp_path),
        ["d"],
        manifest_df,
        lines_per_piece,
    )
    verdicts_df = compare_directories(
        spark, inputs.root1, inputs.root2, str(tmp_path / "out"), inputs.manifest_folder
    )
    assert_same_rows(
        verdicts_df.drop("note"), [("d", "COUNT_MISMATCH", 8, 9, None, 0, 1)]
    )


@pytest.mark.parametrize("lines_per_piece", [7, 1000])
def test_restored_files_and_archive_parse_arbitrary_lines_identically(
    spark, tmp_path, lines_per_piece
):
    rng = random.Random(lines_per_piece)
    formats = product([",", "\x01", "\t", " "], [True, False])
    entries = [
        ManifestEntry(f"d{i}", (), *file_format)
        for i, file_format in enumerate(formats)
    ]
    names = [
        "part-",
        "part-0",
        "part-0.1",
        "part-0:",
        "part-é",
        "part-[0]",
        "part-0 %41",
        "parts",
        "_SUCCESS",
    ]
    rows = [
        (
            entry.dataset,
            1,
            name,
            line_no,
            "".join(rng.choices([*entry.delimiter * 3, *'a "#\0'], k=rng.randrange(4))),
        )
        for entry in entries
        for name in rng.sample(names, 4)
        for line_no in range(1, rng.randrange(2, 40))
    ]
    archive_df = create_small_df(spark, rows, ARCHIVE_SCHEMA)
    datasets_with_header = [entry.dataset for entry in entries if entry.has_header]
    root = restore_files(
        archive_df, str(tmp_path), datasets_with_header, lines_per_piece=lines_per_piece
    ).root1
    expected = ParsedArchive(archive_df, entries).records().collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 40}):
        for entry in entries:
            files = DelimitedFiles(
                spark, f"{root}/{entry.dataset}", entry.delimiter, entry.has_header
            )
            records = [row.fields for row in expected if row.dataset == entry.dataset]
            assert_same_rows(files.records(), records)
            assert inspect_sides([files]).counts == [len(records)]


def test_keeps_all_null_record_with_control_character_delimiter(spark, tmp_path):
    write_files(
        tmp_path,
        {"part-0": "a\x01b\n1\x012\n\x01\n \t\n", "part-1": "\na\x01b\n3\x01\n"},
    )
    files = DelimitedFiles(spark, str(tmp_path), "\x01")
    assert_same_rows(files.records(), [("1", "2"), (None, None), ("3", None)])
    assert inspect_sides([files]).counts == [3]


@pytest.mark.parametrize("is_closed", [False, True])
def test_closed_or_ascii_stdout_does_not_affect_verdicts(
    spark, paths, tmp_path, monkeypatch, is_closed
):
    write_files(
        tmp_path, {"two/cells/part-0": FILES["two/cells/part-0"].replace(";b ", ";é")}
    )
    stdout = io.TextIOWrapper(io.BytesIO(), "ascii", write_through=True)
    if is_closed:
        stdout.close()
    monkeypatch.setattr("sys.stdout", stdout)
    assert_same_rows(
        compare_directories(spark, *paths, parallelism=1).drop("note"), VERDICTS
    )
    assert read_reports(tmp_path / "out").keys() == REPORTS.keys()
    assert is_closed or rb"~1~\xe9~" in stdout.buffer.getvalue()


@pytest.mark.parametrize(
    "only, name, width", [("COUNT_MISMATCH", "keys", 1), ("MISMATCH", "cells", 5)]
)
def test_prunes_unused_columns_and_removes_temp_files(
    spark, paths, tmp_path, monkeypatch, only, name, width
):
    write_files(
        tmp_path,
        {"conf/properties": "header\nID, day~cells~;~true\n_c0~keys~\\t~false\n"},
    )
    column_counts, input_files = [], []

    def spy_compare_sides(left, right, *args):
        column_counts.append(len(left.rows.columns))
        input_files.extend(Path(urlparse(uri).path) for uri in left.rows.inputFiles())
        return tables.compare_sides(left, right, *args)

    monkeypatch.setattr(datasets, "compare_sides", spy_compare_sides)
    with settings(spark, {HOT_ROWS_SETTING: 4}):
        assert_same_rows(
            compare_directories(spark, *paths, only=only).select("status"),
            [(only,), ("NOT_COMPARED",)],
        )
    assert read_reports(tmp_path / "out") == {
        report: lines for report, lines in REPORTS.items() if report.startswith(name)
    }
    assert column_counts == [width]
    assert {(path.suffix, path.exists()) for path in input_files} == {
        (".parquet", False) if width > 1 else ("", True)
    }


def test_manifest_round_trips_through_file(spark, tmp_path):
    entries = [
        ManifestEntry("a~b", ('"x"', "y~\\"), "~", False),
        ManifestEntry(" é", ("k",), "\t"),
        ManifestEntry('q\\"~', ("_c0",), '"'),
    ]
    write_manifest_file(spark, str(tmp_path), entries)
    assert read_manifest_file(spark, str(tmp_path)) == entries


@pytest.mark.parametrize("has_header", [True, False])
def test_restore_splits_long_file_and_preserves_records(spark, tmp_path, has_header):
    lines = ["", "", "", "", "a,b", *(f"{i},x" for i in range(10)), "a,b"]
    archive_df = create_small_df(
        spark,
        [("d", 1, "part-0", *line) for line in enumerate(lines, start=1)],
        ARCHIVE_SCHEMA,
    )
    restore_files(archive_df, str(tmp_path), ["d"] * has_header, lines_per_piece=3)
    assert len(list((tmp_path / "root1" / "d").glob("part-*"))) == 6
    expected = (
        ParsedArchive(archive_df, [ManifestEntry("d", ("a",), ",", has_header)])
        .records()
        .collect()
    )
    restored_df = DelimitedFiles(
        spark, str(tmp_path / "root1" / "d"), ",", has_header
    ).records()
    assert_same_rows(restored_df, [row.fields for row in expected])


def test_reloading_side_overwrites_only_that_side(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/part-0": "n\n1\nx\n",
            "b/part-0": "n\n2\n",
            "c/part-0": "n\n3\n",
            "none/part-0": "n\n",
        },
    )
    schema = StructType.fromDDL("n int")
    table_path = str(tmp_path / "table")
    for folder, side in [("a", 1), ("b", 2), ("c", 2)]:
        load_side(
            DelimitedFiles(spark, str(tmp_path / folder)), schema, table_path, side
        )
    assert_same_rows(
        read_loaded_table(spark, table_path, schema), [(1, 1), (1, None), (2, 3)]
    )
    load_side(DelimitedFiles(spark, str(tmp_path / "none")), schema, table_path, 1)
    assert_same_rows(read_loaded_table(spark, table_path, schema), [(2, 3)])


def test_cli_exit_code_reflects_comparison_outcome(spark, paths, tmp_path):
    for dataset, exit_code in [("same", 0), ("cells", 1), ("absent", 2)]:
        write_files(
            tmp_path,
            {
                "conf/properties": f"header\nid~{dataset}~{';' if dataset == 'cells' else ','}~true\n"
            },
        )
        assert main(["directories", *paths], spark) == exit_code

    spark.sql("SELECT 1 AS k, 1.00 AS price").write.orc(str(tmp_path / "left"))
    spark.sql("SELECT 1 AS k, 2.00 AS price").write.orc(str(tmp_path / "right"))
    command = ["tables", str(tmp_path / "left"), str(tmp_path / "right")]
    options = ["--format", "orc", "--key", "k"]
    assert main([*command, str(tmp_path / "lenient"), *options], spark) == 0
    assert (
        main(
            [
                *command,
                str(tmp_path / "strict"),
                *options,
                "--by-key",
                "--exact",
                "price",
            ],
            spark,
        )
        == 1
    )
    assert main([*command, str(tmp_path / "strict"), *options], spark) == 2


@pytest.mark.parametrize("mode", [[], ["--by-key"], ["--resume"]])
def test_rules_apply_per_dataset_by_header_name(spark, paths, tmp_path, mode):
    write_files(tmp_path, {"conf/properties": "header\nid~cells~;~true\n"})
    lenient_rules = {
        "total": {"tolerance": 10},
        "due": {"ignore": True},
        "note": {"ignore": True},
    }
    for rules, exit_code in [({"no such column": {}}, 2), (lenient_rules, 0)]:
        assert (
            main(
                ["directories", *paths, *mode, "--rules", json.dumps({"cells": rules})],
                spark,
            )
            == exit_code
        )


def test_inspect_reports_malformed_line_locations(spark, paths, tmp_path):
    assert main(["inspect", *paths], spark) == 2
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "malformed_lines"))
    assert_same_rows(malformed_df, [("same", 2, "part-1", 4, "1,too,long", 2, 3)])


def test_discover_infers_manifest_and_compares_by_inferred_keys(spark, tmp_path):
    files = {
        "one/grid/part-0": "x~y~v\n1~1~a\n1~2~a\n2~1~a\n2~2~a\n",
        "two/grid/part-0": "x~y~v\n1~1~a\n1~2~a\n2~1~a\n2~2~b\n",
        "one/plain/part-0": "1\t5\n2\t6\n",
        "two/plain/part-0": "2\t6\n1\t5\n",
        "one/keyless/part-0": "1,1\n1,1\n",
        "two/keyless/part-0": "1,1\n",
    }
    write_files(tmp_path, files)
    assert (
        main(
            ["discover", *(str(tmp_path / name) for name in ("one", "two", "out"))],
            spark,
        )
        == 2
    )
    entries = read_manifest_file(spark, str(tmp_path / "out" / "_manifest"))
    assert entries == [
        ManifestEntry("grid", ("x", "y"), "~", True),
        ManifestEntry("plain", ("_c0",), "\t", False),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "grid")),
        [("CELL", "2|2", 1, "v", "a", "b")],
    )
