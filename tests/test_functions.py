import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import when

from riskweave.functions import credit, names, scores


def evaluate_column(spark, rows, schema, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_names_are_sanitized_and_deduplicated_case_insensitively():
    raw_names = ["a b", "a-b", "A_B", "_x__y_", "a_b_1", "大工"]
    unique_names = names.make_unique_names(map(names.safe_name, raw_names))
    assert unique_names == ["a_b", "a_b_1", "A_B_2", "x_y", "a_b_1_1", "unnamed"]


@given(st.lists(st.text("aA_1 é", max_size=4), max_size=30))
def test_unique_names_never_collide(raw_names):
    unique_names = names.make_unique_names(
        map(names.safe_name, raw_names), reserved=["a"]
    )
    assert len({"a", *(name.lower() for name in unique_names)}) == len(raw_names) + 1


@pytest.mark.parametrize("escaped_literals", ["true", "false"])
def test_string_literals_round_trip_through_sql_parser(
    spark, setting, escaped_literals
):
    setting("spark.sql.parser.escapedStringLiterals", escaped_literals)
    strings = ["", "it's", "back\\n", "${user.name}", "two\nlines", "😀"]
    assert (
        spark.range(1).selectExpr(names.string_array_literal(strings)).first()[0]
        == strings
    )


def test_underpay_flag_excludes_payment_of_exactly_ninety_percent(spark):
    payments = [(900.0, 1000.0), (899.0, 1000.0), (None, 1000.0), (math.nan, 1000.0)]
    flag = credit.underpay_flag(credit.payment_ratio())
    assert evaluate_column(
        spark, payments, "amt_payment double, amt_instalment double", flag
    ) == [0, 1, 0, 0]


def test_late_flag_excludes_unpaid_instalments(spark):
    payment_days = [(-9.0, -10.0), (-10.0, -10.0), (None, -10.0), (math.nan, -10.0)]
    flag = credit.late_flag(credit.payment_delay("paid", "due"))
    assert evaluate_column(spark, payment_days, "paid double, due double", flag) == [
        1,
        0,
        0,
        0,
    ]


def test_utilization_handles_zero_credit_limit(spark):
    balances_and_limits = [(5.0, 0.0), (-5.0, -1e-6), (0.0, -1e-6), (None, 1.0)]
    ratios = evaluate_column(
        spark, balances_and_limits, "b double, l double", credit.utilization("b", "l")
    )
    assert ratios == [5_000_000.0, -math.inf, None, None]


def test_age_bands_include_only_lower_bound(spark):
    days_birth = [(-6574,), (-6575,), (-9132,), (-43829,), (-43830,), (None,)]
    bands = evaluate_column(
        spark, days_birth, "days_birth bigint", credit.age_band(credit.age_in_years())
    )
    assert bands == [None, "[18, 25)", "[25, 35)", "[65, 120)", None, None]


@pytest.mark.parametrize("bins", [10, 15, 49])
def test_probability_bins_are_exact_at_boundaries(spark, bins):
    edges = [index * (1 / bins) for index in range(1, bins)]
    boundary_values = [
        0.0,
        1.0,
        *edges,
        *(math.nextafter(edge, direction) for edge in edges for direction in (0, 1)),
    ]
    actual = evaluate_column(
        spark,
        [(p,) for p in [*boundary_values, -0.1, 1.1]],
        "p double",
        scores.probability_bin(bins),
    )
    assert actual == [
        *(sum(p >= edge for edge in edges) for p in boundary_values),
        None,
        None,
    ]


def test_is_probability_accepts_only_values_in_unit_interval(spark):
    rows = [(0.0,), (1.0,), (None,), (math.nan,), (-1.0,), (9.99,)]
    valid_flags = evaluate_column(
        spark, rows, "p double", when(scores.is_probability(), 1).otherwise(0)
    )
    assert valid_flags == [1, 1, 0, 0, 0, 0]
