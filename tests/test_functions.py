"""Test column expressions against manually calculated values."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.functions import distributions, parsing, times


def parse_values(spark, parser, raw_values):
    df = create_local_dataframe(spark, zip(raw_values), "raw string")
    return [value for (value,) in df.select(parser("raw")).collect()]


def test_timestamp_parsing_requires_valid_date_and_exact_format(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "  2023-03-12 02:30:00 ": datetime(2023, 3, 12, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = ["2023-02-29 10:00:00", "0000-01-01 00:00:00", "2023-01-05 10:00:00Z"]
    invalid += ["2023-01-05", "", None]
    assert parse_values(spark, parsing.read_time, valid) == list(valid.values())
    assert set(parse_values(spark, parsing.read_time, invalid)) == {None}


def test_money_parsing_is_exact_and_never_rounds(spark):
    valid = ["-0.5", " 007 ", "999999999999.99"]
    assert parse_values(spark, parsing.read_money, valid) == list(map(Decimal, valid))
    invalid = ["1.234", "12,50", "1e2", "+3", ".5", "5.", "1000000000000", "5\n"]
    assert set(parse_values(spark, parsing.read_money, invalid)) == {None}


def test_integer_parsing_accepts_up_to_nine_ascii_digits(spark):
    inputs = ["03", " -1", "999999999", "4.0", "1234567890", "٣"]
    assert parse_values(spark, parsing.read_whole, inputs) == [
        3,
        -1,
        999999999,
        None,
        None,
        None,
    ]


def test_typed_columns_pass_through_unchanged(spark):
    values = (datetime(2023, 5, 1, 8), Decimal("12.50"), 4)
    typed_df = create_local_dataframe(
        spark, [values], "t timestamp_ntz, m decimal(18,2), w int"
    )
    parsed_cols = [
        parsing.read_time("t"),
        parsing.read_money("m"),
        parsing.read_whole("w"),
    ]
    assert typed_df.select(parsed_cols).first() == values


@pytest.mark.parametrize(
    "zone", ["America/Sao_Paulo", "America/Asuncion", "Pacific/Kiritimati"]
)
def test_timestamp_arithmetic_ignores_session_timezone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = create_local_dataframe(
        spark,
        [(datetime(2017, 10, 1), datetime(2017, 10, 15))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    exprs = [
        times.days_between("a", "b"),
        times.month_label("a"),
        times.iso_weekday("b"),
    ]
    assert df.select(exprs).first() == (14.0, "2017-10", 7)


def test_month_numbers_are_consecutive_across_years(spark):
    december, january = parse_values(spark, times.month_number, ["2023-12", "2024-01"])
    assert january - december == 1


def test_p_values_match_t_table(spark):
    t_table = [
        (12.706205, 1.0, 0.05),
        (-2.228139, 10.0, 0.05),
        (2.749996, 30.0, 0.01),
        (1.959964, 9e7, 0.05),
        (1.959964, 1e12, 0.05),
        (0.0, 4.5, 1.0),
        (40.0, 500.0, 0.0),
    ]
    df = create_local_dataframe(
        spark, t_table, "t double, degrees double, expected double"
    )
    p_value = distributions.student_p_value(F.col("t"), F.col("degrees"))
    for actual, expected in df.select(p_value, "expected").collect():
        assert actual == pytest.approx(expected, rel=1e-5, abs=0)


def test_poisson_weights_have_unit_mean_and_variance(spark):
    draws = spark.range(200_000).withColumn("u", distributions.uniform_draw(7, "id"))
    weight = distributions.poisson_weight("u")
    assert draws.agg(F.avg(weight), F.var_pop(weight)).first() == pytest.approx(
        (1, 1), abs=0.02
    )
