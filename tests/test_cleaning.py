from riskframe.operators.cleaning import remove_outliers, report_outliers
from riskframe.operators.duplicates import (
    dedupe_columns,
    dedupe_rows,
    find_duplicate_columns,
)
from tests.support import NAN, collect_sorted_rows


def test_outlier_bounds_are_inclusive_and_skip_missing_columns(table, caplog):
    df = table("dti string", ["50", "50.01", "-1", "x", None])
    assert collect_sorted_rows(remove_outliers(df)) == [(-1.0,), (50.0,)]
    assert collect_sorted_rows(remove_outliers(df, {"dti": 0})) == [(-1.0,)]
    assert remove_outliers(df, {}).count() == 5
    with caplog.at_level("INFO", "riskframe"):
        report_outliers(df)
    assert "5 rows before, 2 after" in caplog.text


def test_dedupe_rows_treats_nan_and_null_as_equal(table):
    df = table(
        "id int, x double, t string", [(2, NAN, None), (1, None, None), (3, None, "")]
    )
    assert collect_sorted_rows(dedupe_rows(df, "id")) == [
        (1, None, None, 2),
        (3, None, "", 1),
    ]


def test_duplicate_columns_are_detected_by_row_wise_value_equality(table):
    df = table(
        "a int, swapped int, same double, same_swapped long, text string",
        [(1, 2, 1.0, 2, "1"), (2, 1, 2.0, 1, "2"), (None, None, NAN, None, None)],
    )
    assert find_duplicate_columns(df) == {"same": "a", "same_swapped": "swapped"}
    assert dedupe_columns(df)[0].columns == ["a", "swapped", "text"]


def test_large_integers_differ_from_their_rounded_doubles(table):
    assert (
        find_duplicate_columns(table("a long, b double", [(2**53 + 1, float(2**53))]))
        == {}
    )
