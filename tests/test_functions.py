"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from riskframe.functions.columns import col, array_literal, nan_to_null
from riskframe.functions.conditions import Threshold
from riskframe.functions.recoding import (
    flag_at_least_one,
    flag_nonzero,
    map_values,
    predicted_class,
)
from riskframe.functions.text import lowercase, parse_month, parse_number, suffix
from tests.support import NAN


def assert_function_results(table, data_type, function, expected):
    results = (
        table(f"x {data_type}", list(expected)).select(function(F.col("x"))).collect()
    )
    assert [result for (result,) in results] == list(expected.values())


def test_parse_number_accepts_only_decimal_numbers(table):
    valid = {" 12.5 ": 12.5, "+7": 7.0, ".5": 0.5, "5.": 5.0, "-1.2E1": -12.0}
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "18.5%",
        "12,500",
        "1d",
        "0x1p3",
        "7\n",
        "\t7",
        "٣",
        None,
    ]
    assert_function_results(
        table, "string", parse_number, valid | dict.fromkeys(invalid)
    )


def test_parse_month_requires_exact_format(table):
    valid = {
        "Mar-2014": date(2014, 3, 1),
        "dEC-1955": date(1955, 12, 1),
        "JAN-1500": date(1500, 1, 1),
    }
    invalid = [
        "March-2014",
        "Mar-14",
        "2014-03",
        " Mar-2014",
        "Mar-2014\n",
        "Foo-2014",
        "ſep-2014",
        "",
        None,
    ]
    assert_function_results(
        table, "string", parse_month, valid | dict.fromkeys(invalid)
    )


def test_text_helpers(table):
    assert_function_results(
        table, "string", lowercase, {"DÉBT I": "débt i", "ΟΔΟΣ": "οδος", None: None}
    )
    assert_function_results(
        table,
        "string",
        lambda x: suffix(x, 5),
        {"Town\r\nZZ 00813": "00813", "abc": "abc", None: None},
    )


def test_flags(table):
    assert_function_results(
        table,
        "double",
        flag_nonzero,
        {0.0: 0, 0.5: 1, 3.0: 1, -1.0: 1, None: 1, NAN: 1},
    )
    assert_function_results(
        table,
        "double",
        flag_at_least_one,
        {0.0: 0, 0.5: 0.5, 3.0: 1, -1.0: -1, None: None, NAN: None},
    )
    assert_function_results(
        table, "double", predicted_class, {0.5: 0, 0.500001: 1, None: None, NAN: None}
    )


def test_unmapped_values_become_null(table):
    assert_function_results(
        table,
        "string",
        lambda x: map_values(x, {" 36": 36}),
        {" 36": 36, "36": None, None: None},
    )


def test_thresholds_exclude_null_and_nan(table):
    df = table("x double", [1.0, 2.0, 3.0, NAN, None])
    match_counts = {
        op: df.filter(Threshold("x", op, 2).holds()).count()
        for op in ("<", "<=", "==", ">=", ">")
    }
    assert match_counts == {"<": 1, "<=": 2, "==": 1, ">=": 2, ">": 1}


def test_column_names_with_dots_and_backticks(table):
    df = table("a double, b int", [(NAN, 1)]).toDF("a.b", "c`d")
    assert nan_to_null(df).select(col("a.b"), col("c`d")).first().asDict() == {
        "a.b": None,
        "c`d": 1,
    }


def test_array_literal_preserves_special_characters(spark):
    strings = ["", 'a"b', "back\\slash", "${x}", "line\nbreak", "\U0001f3e0"]
    assert spark.range(1).select(array_literal(strings, "string")).first()[0] == strings
