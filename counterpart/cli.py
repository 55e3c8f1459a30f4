"""Command-line interface. The exit code is 0 if everything matches, 1 if there are differences and 2 on error."""

import argparse
import json
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from counterpart.functions.rules import EXACT, Rule
from counterpart.operators import intake
from counterpart.plans.directories import (
    PREVIEW_ROWS,
    compare_directories,
    compare_directories_by_key,
)
from counterpart.plans.discovery import compare_without_manifest
from counterpart.plans.resumable import resume_comparison
from counterpart.plans.tables import (
    ERROR,
    MATCH,
    compare_tables,
    compare_tables_by_key,
    format_verdict,
)
from counterpart.runtime.concurrency import DEFAULT_PARALLELISM
from counterpart.runtime.session import session_builder
from counterpart.runtime.storage import join
from counterpart.runtime.workspace import new_scratch_path, persist_as_parquet
from counterpart.sources.archive import capture_lines
from counterpart.sources.manifest import OK, read_manifest_file

log = logging.getLogger(__name__)

SAME, DIFFERENT, TROUBLE = 0, 1, 2


def _get_exit_code(statuses: Iterable[str]) -> int:
    return max(
        ({MATCH: SAME, ERROR: TROUBLE}.get(status, DIFFERENT) for status in statuses),
        default=SAME,
    )


def _build_rules(config: Mapping[str, Mapping]) -> dict[str, Rule]:
    return {column: Rule(**options) for column, options in config.items()}


def _run_directories(spark: SparkSession, args: argparse.Namespace) -> int:
    paths = (args.root1, args.root2, args.output, args.manifest_folder)
    rules = {dataset: _build_rules(config) for dataset, config in args.rules.items()}
    verdicts = args.job(
        spark, *paths, rules=rules, parallelism=args.parallelism, preview_rows=args.show
    )
    return _get_exit_code(row.status for row in verdicts.collect())


def _run_discover(spark: SparkSession, args: argparse.Namespace) -> int:
    verdicts = compare_without_manifest(
        spark, args.root1, args.root2, args.output, preview_rows=args.show
    )
    return _get_exit_code(row.status for row in verdicts.collect())


def _run_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    left, right = (
        spark.read.format(args.format).load(path).drop(*args.ignore)
        for path in (args.left, args.right)
    )
    rules = _build_rules(args.rules) | dict.fromkeys(args.exact, EXACT)
    comparison = args.job(
        left, right, args.key, rules, args.output, by_name=args.by_name
    )
    print(format_verdict(comparison.verdict))
    skipped_by_reason = {
        "skipped for their type:": comparison.skipped_columns,
        "only in the left table:": comparison.only_left,
        "only in the right table:": comparison.only_right,
    }
    for reason, names in skipped_by_reason.items():
        if names:
            print(reason, ", ".join(names))
    if args.show and comparison.verdict.status != MATCH:
        comparison.findings.show(args.show, truncate=80)
    return _get_exit_code([comparison.verdict.status])


def _run_inspect(spark: SparkSession, args: argparse.Namespace) -> int:
    entries = read_manifest_file(spark, args.manifest_folder)
    lines = persist_as_parquet(
        capture_lines(spark, args.root1, args.root2), new_scratch_path(spark, "archive")
    )
    parsed = intake.ParsedArchive(lines, entries)
    checks = {
        "entries": intake.validate_entries(lines, entries),
        "counts": intake.compare_record_counts(lines, entries),
        "layouts": intake.detect_layouts(lines),
        "files": intake.build_file_inventory(lines, entries),
        "columns": intake.detect_schema_drift(parsed.column_types()),
        "malformed_lines": parsed.malformed_lines(),
    }
    for name, result in checks.items():
        report = persist_as_parquet(result, join(args.output, name))
        if args.show:
            print(f"{name}:")
            report.show(args.show, truncate=80)
    return (
        SAME
        if all(row.finding == OK for row in checks["entries"].collect())
        else TROUBLE
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("counterpart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    directories = commands.add_parser(
        "directories", help="compare two directories of delimited datasets"
    )
    discover = commands.add_parser(
        "discover", help="compare two such directories that have no manifest"
    )
    tables = commands.add_parser("tables", help="compare two stored tables")
    inspect = commands.add_parser(
        "inspect", help="examine the files of two directories without comparing them"
    )

    for command in (directories, discover, inspect):
        command.add_argument(
            "root1", help="folder with the trusted side's <dataset>/part-* files"
        )
        command.add_argument(
            "root2", help="folder with the other side's <dataset>/part-* files"
        )
        command.add_argument("output", help="folder for the reports")
    for command in (directories, inspect):
        command.add_argument(
            "manifest_folder", help="folder that holds the file 'properties'"
        )
    mode = directories.add_mutually_exclusive_group()
    job_opts = {"dest": "job", "action": "store_const"}
    mode.add_argument(
        "--by-key",
        const=compare_directories_by_key,
        help="pair by key, not by position",
        **job_opts,
    )
    mode.add_argument(
        "--resume",
        const=resume_comparison,
        help="keep a journal and skip finished datasets",
        **job_opts,
    )
    directories.add_argument(
        "--parallelism",
        type=int,
        default=DEFAULT_PARALLELISM,
        help="datasets at a time",
    )
    directories.add_argument(
        "--rules",
        type=json.loads,
        default={},
        help='JSON such as {"invoices": {"total": {"tolerance": 0}}}',
    )

    tables.add_argument("left", help="path of the trusted table")
    tables.add_argument("right", help="path of the other table")
    tables.add_argument("output", help="path for the findings")
    tables.add_argument("--key", nargs="+", required=True, help="key columns")
    tables.add_argument(
        "--format",
        default="parquet",
        help="any Spark source that carries its own schema",
    )
    tables.add_argument("--ignore", nargs="+", default=[], help="columns to leave out")
    tables.add_argument(
        "--exact", nargs="+", default=[], help="columns to compare without any leniency"
    )
    tables.add_argument(
        "--rules",
        type=json.loads,
        default={},
        help='JSON such as {"rate": {"decimals": 3}}',
    )
    tables.add_argument(
        "--by-name", action="store_true", help="match columns by name, not by position"
    )
    tables.add_argument(
        "--by-key",
        const=compare_tables_by_key,
        help="pair by key, not by position",
        **job_opts,
    )

    for command in (directories, discover, tables, inspect):
        command.add_argument(
            "--show",
            type=int,
            default=PREVIEW_ROWS,
            help="rows to print of each report",
        )
    directories.set_defaults(run=_run_directories, job=compare_directories)
    discover.set_defaults(run=_run_discover)
    tables.set_defaults(run=_run_tables, job=compare_tables)
    inspect.set_defaults(run=_run_inspect)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(spark or session_builder().getOrCreate(), args)
    except Exception:
        log.exception("the job failed")
        return TROUBLE
