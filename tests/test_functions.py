"""Test column expressions against truth tables and plain Python implementations."""

import csv
import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from starloom.functions.amounts import repair_amount, repair_price
from starloom.functions.csv_cells import (
    is_blank,
    is_well_quoted,
    split_cells,
    try_cast_cell,
)
from starloom.functions.dates import age_in_years, parse_yyyymmdd
from starloom.functions.expectations import (
    Expectation,
    fails_any_rule,
    failed_rule_names,
)
from starloom.functions.text import decode, spell_out, remove_prefix
from tests.odd_data import INT_MAX, INT_MIN
from tests.support import evaluate


def assert_maps(spark, expression, examples):
    values = evaluate(spark, expression, [(text,) for text in examples], "text string")
    assert dict(zip(examples, values)) == examples


def test_amount_and_price_are_repaired_from_raw_values(spark):
    examples = {
        (None, 2, 10): (20, 10.0),
        (0, 2, 10): (20, 10.0),
        (19, 2, 10): (20, 10.0),
        (20, 2, None): (20, 10.0),
        (-20, 2, None): (None, -10.0),
        (None, 2, None): (None, None),
        (30, 2, -10): (20, 15.0),
        (20, 2, 0): (0, 10.0),
        (20, 0, 0): (0, None),
        (20, -2, 10): (-20, 10.0),
        (None, None, 10): (None, 10.0),
        (5, 2, INT_MAX): (5, float(INT_MAX)),
        (5, -1, INT_MIN): (INT_MIN, -5.0),
    }
    raw_columns = F.col("amount"), F.col("quantity"), F.col("price")
    repaired = F.struct(repair_amount(*raw_columns), repair_price(*raw_columns))
    assert evaluate(
        spark, repaired, examples, "amount int, quantity int, price int"
    ) == list(examples.values())


def test_parse_yyyymmdd_accepts_only_valid_dates(spark):
    def expected_date(digits):
        try:
            return (
                date(digits // 10000, digits // 100 % 100, digits % 100)
                if digits >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000, -2024)
    values = [
        INT_MIN,
        INT_MAX,
        *(year * 10000 + mmdd for year in years for mmdd in (*range(1400), 9999)),
    ]
    assert evaluate(spark, parse_yyyymmdd("n"), zip(values), "n int") == list(
        map(expected_date, values)
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29), date(2000, 2, 28)]
    rows = [(date(2000, 2, 29), day) for day in days]
    assert evaluate(
        spark, age_in_years("born", "day"), rows, "born date, day date"
    ) == [22, 23, 24, -1]


def test_decode_ignores_case_and_spaces_but_not_tabs(spark):
    examples = {
        "S": "Single",
        " s ": "Single",
        "\tS": "n/a",
        "Single": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert_maps(spark, decode("text", {"S": "Single"}), examples)


def test_spell_out_is_case_sensitive_and_keeps_unmapped_text(spark):
    examples = {" DE ": "Germany", "de": "de", " Peru": "Peru", " ": "n/a", None: "n/a"}
    assert_maps(spark, spell_out("text", {"DE": "Germany"}), examples)


def test_remove_prefix_strips_one_leading_match(spark):
    examples = {
        "NAS1": "1",
        "NASNAS1": "NAS1",
        "NAS": "",
        "nas1": "nas1",
        " NAS1": " NAS1",
        None: None,
    }
    assert_maps(spark, remove_prefix(F.col("text"), "NAS"), examples)


def test_split_cells_matches_csv_module_for_well_quoted_lines(spark):
    cells = ["", "a", " a ", '""', '"a,b"', '"a""b"', '""""', '","', '""","""', "\\"]
    lines = [",".join(line) for line in itertools.product(cells, repeat=3)]
    assert_maps(spark, split_cells(F.col("text")), dict(zip(lines, csv.reader(lines))))
    # The malformed lines are synthetic test data.
    malformed = ['a"b', '"a', '"a"b', ' "a"', '"""']
    assert_maps(
        spark,
        is_well_quoted(F.col("text")),
        dict.fromkeys(lines, True) | dict.fromkeys(malformed, False),
    )


def test_split_cells_handles_very_long_lines(spark):
    line = ",".join(['"a""b"'] * 50_000)
    assert_maps(spark, split_cells(F.col("text")), {line: ['a"b'] * 50_000})


def test_is_blank_matches_only_ascii_whitespace(spark):
    assert_maps(
        spark,
        is_blank(F.col("text")),
        {"": True, " \t\f\v": True, "\u00a0": False, " ,": False},
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (StringType(), {" a ": " a ", " ": " "}, [""]),
        (
            IntegerType(),
            {"+7": 7, "-007": -7, str(INT_MIN): INT_MIN},
            [
                "",
                " 1",
                "1 ",
                "1\t",
                "\x001",
                "1.0",
                "1.",
                "1e3",
                "-",
                "\u0661",
                str(INT_MAX + 1),
            ],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-1-5",
                "2024",
                "2024-01-05 ",
                "2024-01-05T00",
                "0000-01-01",
                "+2024-1-05",
            ],
        ),
    ],
    ids=["text", "integer", "date"],
)
def test_try_cast_cell_casts_strictly(spark, data_type, fitting, unfit):
    assert_maps(
        spark, try_cast_cell(F.col("text"), data_type), fitting | dict.fromkeys(unfit)
    )


def test_null_result_fails_expectation(spark):
    rules = [Expectation("positive", "n > 0"), Expectation("even", "n % 2 = 0")]
    rows = [(2,), (1,), (None,)]
    assert evaluate(spark, failed_rule_names(rules), rows, "n int") == [
        [],
        ["even"],
        ["even", "positive"],
    ]
    assert evaluate(spark, fails_any_rule(rules), rows, "n int") == [False, True, True]
