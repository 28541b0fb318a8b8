"""Tests for the column naming convention and scalar SQL expressions."""

import math

import pytest

from caseloom.functions.dates import parse_date_strict
from caseloom.functions.naming import ColumnKind, kind_of
from caseloom.functions.numbers import row_mean, smoothed_log_loss
from caseloom.functions.sql import assign, literal, create_local_df, lookup_expr
from caseloom.functions.text import percent_range
from caseloom.operators.casting import (
    cast_and_clean_columns,
    cast_columns_by_name,
    downcast_keys,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("case_id", ColumnKind.KEY),
        ("WEEK_NUM", ColumnKind.KEY),
        ("target", ColumnKind.KEY),
        ("num_group2", ColumnKind.INDEX),
        ("date_decision", ColumnKind.DATE),
        ("annuity_780A", ColumnKind.NUMBER),
        ("birth_259d", ColumnKind.DATE),
        ("district_901m", ColumnKind.MASKED),
        ("role_1084l", ColumnKind.OTHER),
        ("remark", None),
    ],
)
def test_exact_column_name_takes_precedence_over_suffix(name, kind):
    assert kind_of(name) is kind


def test_parse_date_strict_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31"]
    invalid = [
        "",
        "n/a",
        "2023-02-29",
        "2021-7-4",
        "2022-03",
        " 2022-05-11",
        "2022-05-11\n",
        "2022-05-11 10:00",
    ]
    df = create_local_df(
        spark,
        [(text,) for text in [*valid, *invalid, "0000-01-01", None]],
        "text string",
    )
    parsed_df = df.selectExpr(f"string({parse_date_strict('text')}) AS day").filter(
        "day IS NOT NULL"
    )
    assert collect_sorted_rows(parsed_df) == [(text,) for text in sorted(valid)]


def test_percent_range_parses_width_and_midpoint(spark):
    valid = {
        "5% - 8%": (3, 6.5),
        "5 - 8": (3, 6.5),
        "007% - 255%": (248, 131.0),
        "1%0 - 10": (0, 10.0),
    }
    invalid = [
        None,
        "",
        "5%",
        "8% - 5%",
        "5.5 - 8",
        "5-8",
        "5 – 8",
        " 5 - 8",
        "1 - 2 - 3",
        "1 - 256",
        "1 - " + "9" * 30,
    ]
    expected = valid | dict.fromkeys(invalid, (None, None))
    parsed_df = assign(
        create_local_df(spark, [(text,) for text in expected], "band string"),
        percent_range("band"),
    )
    assert {
        band: (width, midpoint) for band, width, midpoint in parsed_df.collect()
    } == expected


def test_smoothed_loss_stays_finite_for_extreme_scores(spark):
    scores_df = create_local_df(
        spark, [(-1e6, 1), (0.0, 1), (1e6, 1)], "x double, y int"
    )
    losses = [
        row[1]
        for row in collect_sorted_rows(
            scores_df.selectExpr("x", smoothed_log_loss("x", "y", 0.005))
        )
    ]
    assert losses == pytest.approx([997_500, math.log(2), 2500])
    with pytest.raises(ValueError, match="Smoothing"):
        smoothed_log_loss("x", "y", 1.0)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        0.1 + 0.2,
        -math.inf,
        2**60,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_expressions_return_null_for_empty_inputs(spark):
    row = (
        spark.range(1)
        .selectExpr(
            row_mean([]), row_mean(["1D", "NULL", "2D"]), lookup_expr("id", {}, "int")
        )
        .first()
    )
    assert tuple(row) == (None, 1.5, None)


def test_casting_is_idempotent_and_keeps_non_finite_values_until_cleaning(spark):
    schema = (
        "CASE_ID int, amount_1A string, rate_2L double, area_3M int, seen_4D string"
    )
    typed_df = cast_columns_by_name(
        create_local_df(spark, [(1, "abc", math.inf, 950, "2020-01-02")], schema)
    )
    assert typed_df.dtypes == [
        ("case_id", "bigint"),
        ("amount_1A", "double"),
        ("rate_2L", "double"),
        ("area_3M", "string"),
        ("seen_4D", "date"),
    ]
    assert typed_df.first()[:4] == (1, None, math.inf, "950")
    assert cast_columns_by_name(typed_df).collect() == typed_df.collect()
    assert cast_and_clean_columns(typed_df).first().rate_2L is None


def test_downcast_keys_raises_on_overflow(spark):
    with pytest.raises(Exception, match="num_group1 does not fit 32 bits"):
        downcast_keys(spark.range(2**31, 2**31 + 1).toDF("num_group1")).collect()
