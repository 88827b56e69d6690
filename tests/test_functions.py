"""Unit tests for the SQL expression builders and numeric helpers."""

import math
from datetime import date

import pytest

from pricewalk.config import DEFAULT_CONFIG
from pricewalk.functions.numeric import finite_or_null
from pricewalk.functions.schedule import phase_bounds
from pricewalk.functions.split import split_bucket
from pricewalk.functions.sql import case_when, let, literal, is_in
from pricewalk.functions.student_t import critical_value
from pricewalk.functions.weeks import week_start, window_starts
from tests.odd_rows import EDGE_CASE_NAMES


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    originals = [
        None,
        True,
        -(2**62),
        0.1 + 0.2,
        -math.inf,
        date(1969, 12, 31),
        "",
        *EDGE_CASE_NAMES,
    ]
    assert evaluate(spark, *map(literal, originals)) == originals


def test_let_bindings_can_reference_earlier_bindings(spark):
    assert evaluate(
        spark, let("a * b", a="2", b="a + 1"), let("n IS NULL", n="NULL")
    ) == [6, True]


def test_is_in_matches_null_only_when_listed(spark):
    predicates = [
        is_in("NULL", [1, None]),
        is_in("1", [1]),
        is_in("1", [None]),
        is_in("1", []),
    ]
    assert evaluate(spark, *predicates) == [True, True, False, False]


def test_case_when_skips_false_and_null_conditions(spark):
    case_expr = case_when(
        {"a": "boolean(NULL)", "b": "false", "c": "true", "d": "true"}
    )
    assert evaluate(spark, case_expr, case_when({}, "none")) == ["c", "none"]


def test_non_finite_values_become_null(spark):
    expressions = (
        finite_or_null(literal(value))
        for value in (math.nan, math.inf, -math.inf, -1.5)
    )
    assert evaluate(spark, *expressions) == [None, None, None, -1.5]


def test_weeks_start_on_sunday(spark):
    saturday = literal(date(2024, 6, 1))
    sunday = literal(date(2024, 6, 2))
    assert evaluate(spark, week_start(saturday), window_starts(sunday, 2)) == [
        date(2024, 5, 26),
        [date(2024, 6, 2), date(2024, 5, 26)],
    ]


def test_split_bucket_matches_reference_value(spark):
    df = spark.sql("SELECT 'old rod' AS product_name, DATE '1999-12-01' AS sale_date")
    assert df.selectExpr(split_bucket("42")).first()[0] == 41


def test_phases_grow_and_cover_the_horizon(spark):
    expected_lengths = {
        1: [0, 0, 2, 0],
        3: [0, 2, 2, 0],
        5: [0, 2, 4, 0],
        8: [0, 2, 6, 1],
        15: [2, 4, 6, 4],
        20: [2, 4, 8, 7],
        35: [2, 4, 8, 22],
    }
    all_bounds = evaluate(
        spark,
        *(phase_bounds(str(n_days), DEFAULT_CONFIG) for n_days in expected_lengths)
    )
    assert [
        [end - start for start, end in zip(bounds, bounds[1:])] for bounds in all_bounds
    ] == list(expected_lengths.values())


@pytest.mark.parametrize(
    ("confidence", "df", "tabulated"),
    [
        (0.95, 1, 12.706205),
        (0.95, 2, 4.302653),
        (0.95, 6, 2.446912),
        (0.95, 31, 2.039513),
        (0.95, 32, 2.036933),
        (0.95, 120, 1.979930),
        (0.99, 10, 3.169273),
    ],
)
def test_student_t_matches_published_tables(confidence, df, tabulated):
    assert critical_value(confidence, df) == pytest.approx(tabulated, abs=1e-6)
