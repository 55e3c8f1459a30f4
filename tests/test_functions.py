"""Tests for column expressions, using table-driven cases and pure Python reference implementations."""

import math
import random
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from counterpart.functions.fields import field_values, split_fields
from counterpart.functions.numbers import to_cents, round_exact
from counterpart.functions.parsing import convert
from counterpart.functions.rules import EXACT, IGNORE, STANDARD, Rule
from counterpart.functions.text import fold_case, fold_name
from counterpart.runtime.workspace import create_small_df
from counterpart.sources.delimited import infer_schema
from tests.support import assert_same_rows

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("decimals", [0, 2, 3, 10])
def test_rounding_matches_exact_decimal_arithmetic(spark, decimals):
    rng = random.Random(decimals)
    ties = [
        (rng.randrange(10 ** rng.randrange(18)) + 0.5) / 10**decimals
        for _ in range(5000)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, INF)
    ]
    values = [
        sign * value
        for value in [*ties, *near_ties, 0.0, 5e-324, 1e300, sys.float_info.max]
        for sign in (1, -1)
    ]
    quantum = Decimal(1).scaleb(-decimals)
    context = Context(prec=400)
    expected = [
        (value, float(Decimal(value).quantize(quantum, ROUND_HALF_EVEN, context)))
        for value in values
    ]
    expected += [(value, value) for value in (NAN, INF, -INF, None)]
    df = create_small_df(spark, [row[:1] for row in expected], "x double")
    assert_same_rows(df.select("x", round_exact(F.col("x"), decimals)), expected)


def test_to_cents_converts_only_valid_amounts(spark):
    cases = [
        (2.675, 267),
        (-0.125, -12),
        (999999999999.99, 99999999999999),
        (1e12, None),
        (NAN, None),
        (None, None),
    ]
    df = create_small_df(spark, cases, "x double, cents bigint")
    assert_same_rows(df.select("x", to_cents(F.col("x"))), cases)


MIDNIGHT = datetime(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)
EVE = datetime(2024, 3, 9, 23, 59, 59, 999999)


@pytest.mark.parametrize(
    "rule, kind, matching, differing",
    [
        (
            STANDARD,
            "double",
            [
                (1.0, 1.01),
                (1.0, 1.0149),
                (2.675, 2.66),
                (0.0, -0.0),
                (NAN, NAN),
                (INF, INF),
                (4e9 + 0.1, 4e9 + 0.11),
            ],
            [
                *[(1.0, 1.02), (1.0, 1.0151), (1.004, 1.016), (2.675, 2.69)],
                *[(NAN, 1.0), (INF, -INF), (INF, NAN), (0.0, None)],
            ],
        ),
        (
            STANDARD,
            "string",
            [
                ("abc", "ABC"),
                ("ΟΔΟΣ", "οδοσ"),
                ("οδος", "οδοσ"),
                ("İı", "ii"),
                ("ſ", "S"),
                (None, "nUlL"),
            ],
            [("a", "a "), ("ß", "SS"), ("é", "e\u0301"), (None, ""), (None, " NULL")],
        ),
        (
            STANDARD,
            "timestamp_ntz",
            [(MIDNIGHT, NOON)],
            [(EVE, MIDNIGHT), (NOON, None)],
        ),
        (
            STANDARD,
            "date",
            [],
            [(date(2024, 1, 1), date(2024, 1, 2)), (date(2024, 1, 1), None)],
        ),
        (STANDARD, "int", [(1, 1)], [(1, 2), (0, None)]),
        (STANDARD, "bigint", [], [(2**53, 2**53 + 1)]),
        (STANDARD, "boolean", [(True, True)], [(True, False), (False, None)]),
        (STANDARD, "decimal(5,2)", [(Decimal(1), Decimal(2)), (Decimal(1), None)], []),
        (EXACT, "decimal(5,2)", [], [(Decimal("1.00"), Decimal("1.01"))]),
        (EXACT, "timestamp_ntz", [], [(MIDNIGHT, NOON)]),
        (EXACT, "array<int>", [([1], [1])], [([1], [1, 2])]),
        (IGNORE, "int", [(1, 2)], []),
        (
            Rule(case_sensitive=True),
            "string",
            [(None, "Null")],
            [("a", "A"), ("NULL", "null"), (None, "a")],
        ),
        (
            Rule(decimals=0, tolerance=5),
            "double",
            [(0.5, 5.4), (1.5, 7.0)],
            [(0.5, 5.5)],
        ),
        (Rule(decimals=3, tolerance=0), "double", [(1.0, 1.0004)], [(0.0, 0.0005)]),
        (Rule(tolerance=0.29), "double", [(0.0, 0.29)], [(0.0, 0.3)]),
        (STANDARD, "float", [(1.0, 900.0)], []),
        (
            Rule(tolerance=0.5),
            "float",
            [(1.0, 1.5), (NAN, NAN)],
            [(1.0, 1.5078125), (1.0, NAN), (1.0, None)],
        ),
        (
            Rule(tolerance=5),
            "int",
            [(10, 11), (-2, 3)],
            [(10, 16), (-(2**31), 2**31 - 1), (0, None)],
        ),
        (
            Rule(tolerance=1.5),
            "bigint",
            [(2**62, 2**62 + 1)],
            [(2**62, 2**62 + 2), (-(2**63), 2**63 - 1)],
        ),
        (
            Rule(tolerance=0.5),
            "decimal(5,2)",
            [(Decimal("0.75"), Decimal("1.25")), (Decimal("-0.25"), Decimal("0.25"))],
            [
                (Decimal(1), Decimal(900)),
                (Decimal("0.75"), Decimal("1.26")),
                (Decimal(0), None),
            ],
        ),
        (
            Rule(tolerance=1),
            "decimal(38,18)",
            [(Decimal(7), Decimal(8))],
            [(Decimal(7), 8 + Decimal("1e-18"))],
        ),
        (
            Rule(tolerance=1),
            "decimal(38,0)",
            [],
            [(Decimal("9" * 38), Decimal("-" + "9" * 38))],
        ),
        (
            Rule(decimals=1, tolerance=0),
            "decimal(5,2)",
            [(Decimal("0.25"), Decimal("0.15"))],
            [(Decimal("0.25"), Decimal("0.26"))],
        ),
    ],
)
def test_rules_detect_differences_symmetrically(spark, rule, kind, matching, differing):
    cases = [
        (*pair, pair in differing) for pair in [*matching, *differing, (None, None)]
    ]
    cases += [(right, left, differs) for left, right, differs in cases]
    df = create_small_df(spark, cases, f"a {kind}, b {kind}, expected boolean")
    assert_same_rows(
        df.select(
            "a", "b", rule.differs(F.col("a"), F.col("b"), df.schema["a"].dataType)
        ),
        cases,
    )


def test_doubles_are_rounded_and_formatted_compactly(spark):
    cases = [
        (3.0, "3.0"),
        (12.504, "12.5"),
        (-0.001, "-0.0"),
        (NAN, "NaN"),
        (-INF, "-Infinity"),
        (1.25e7, "1.25E7"),
    ]
    df = create_small_df(spark, cases, "x double, text string")
    assert_same_rows(df.select("x", STANDARD.show(F.col("x"), DoubleType())), cases)


@pytest.mark.parametrize(
    "parameters",
    [
        {"decimals": -1},
        {"decimals": 11},
        {"tolerance": -1},
        {"tolerance": NAN},
        {"exact": True, "tolerance": 1},
    ],
)
def test_rule_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        Rule(**parameters)


def test_case_folding_is_consistent_between_spark_and_python(spark):
    letters = [
        letter
        for letter in map(chr, range(0x1F000))
        if letter.lower() != letter.upper()
    ]
    rows = [
        (letter, letter.upper() if len(letter.upper()) == 1 else letter)
        for letter in letters
    ]
    folded_df = create_small_df(spark, rows, "a string, b string").select(
        "a", fold_case(F.col("a")), fold_case(F.col("b"))
    )
    assert_same_rows(
        folded_df,
        [(letter, fold_name(letter), fold_name(letter)) for letter in letters],
    )
    assert all(len(fold_name(letter)) == 1 for letter in letters)


def reference_split(line: str, delimiter: str) -> list[str | None]:
    fields, pos = [], 0
    while True:
        value = ""
        if line.startswith('"', pos):
            pos += 1
            while pos < len(line) and line[pos] != '"':
                pos += line.startswith('\\"', pos)
                value, pos = value + line[pos], pos + 1
            pos += 1
        end = line.find(delimiter, pos)
        fields.append(value + line[pos : None if end < 0 else end] or None)
        if end < 0:
            return fields
        pos = end + len(delimiter)


@pytest.mark.parametrize("delimiter", [",", "|", "\t", ".", "||", "é", "d"])
def test_split_fields_matches_reference_implementation(spark, delimiter):
    rng = random.Random(delimiter)
    tokens = [delimiter, delimiter, '"', "\\", '\\"', "a", " ", "$1", "😀", "\u2028"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(3000)]
    lines.append('"' + 'x\\"' * 50_000 + '"' + delimiter + "y" * 50_000)
    df = create_small_df(spark, [(line,) for line in lines], "line string")
    split_df = df.select("line", field_values(split_fields(F.col("line"), delimiter)))
    assert_same_rows(
        split_df, [(line, reference_split(line, delimiter)) for line in lines]
    )


def test_infer_schema_selects_narrowest_compatible_type(spark):
    columns = [
        ("int", "-2147483648", "+0000000002147483647"),
        ("bigint", "1", "2147483648"),
        ("bigint", "-9223372036854775808", None),
        ("decimal(38,0)", "9223372036854775808", "9" * 38),
        ("double", "1", "1" + "0" * 38),
        ("double", ".5e-3", "-Infinity"),
        ("timestamp_ntz", "2024-02-29", "2024-03-10 02:30:00"),
        ("boolean", "TRUE", "fAlse"),
        ("string", None, None),
        *(
            ("string", "1", value)
            for value in (
                " 1",
                "1\n",
                "NULL",
                "1f",
                "nan",
                "١",
                "true",
                "2024-01-01",
                ".",
            )
        ),
        *(
            ("string", "2024-01-01", value)
            for value in ("2023-02-29", "2024-1-1", "2024-01-01T10:00:00")
        ),
    ]
    expected, *rows = zip(*columns)
    df = create_small_df(
        spark, rows, ", ".join(f"c{i} string" for i in range(len(columns)))
    )
    assert (
        tuple(field.dataType.simpleString() for field in infer_schema(df)) == expected
    )


@pytest.mark.parametrize(
    "source, target, cases",
    [
        ("bigint", "int", [(7, 7), (2**31, None)]),
        ("double", "int", [(2.0, 2), (2.5, None), (NAN, None)]),
        ("string", "double", [("12.5", 12.5), ("12,5", None), ("n/a", None)]),
        (
            "string",
            "date",
            [
                ("2024-01-31 10:00:00", date(2024, 1, 31)),
                ("31/01/2023", None),
                ("2023-02-30", None),
            ],
        ),
        ("timestamp_ntz", "date", [(EVE, date(2024, 3, 9))]),
        ("date", "int", [(date(2024, 1, 1), None)]),
        ("int", "string", [(1, "1")]),
    ],
)
def test_convert_returns_null_for_invalid_casts(spark, source, target, cases):
    df = create_small_df(spark, cases, f"a {source}, b {target}")
    assert_same_rows(
        df.select("a", convert(F.col("a"), *(field.dataType for field in df.schema))),
        cases,
    )
