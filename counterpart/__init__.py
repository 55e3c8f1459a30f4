"""Compare two versions of a large dataset on Spark: tables, directories of delimited files and streams."""

from counterpart.functions.rules import EXACT, IGNORE, STANDARD, Rule
from counterpart.operators.cells import all_findings, differing_cells, row_status
from counterpart.operators.keys import missing_keys
from counterpart.operators.pairing import (
    pair_by_key,
    pair_by_position,
    pair_by_primary_key,
)
from counterpart.plans.directories import (
    compare_directories,
    compare_directories_by_key,
)
from counterpart.plans.discovery import compare_without_manifest
from counterpart.plans.resumable import resume_comparison
from counterpart.plans.tables import Comparison, compare_tables, compare_tables_by_key

__all__ = [
    "EXACT",
    "IGNORE",
    "STANDARD",
    "Comparison",
    "Rule",
    "all_findings",
    "compare_directories",
    "compare_directories_by_key",
    "compare_tables",
    "compare_tables_by_key",
    "compare_without_manifest",
    "differing_cells",
    "missing_keys",
    "pair_by_key",
    "pair_by_position",
    "pair_by_primary_key",
    "resume_comparison",
    "row_status",
]
