"""Cleaning functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feederflow.functions import (
    rounded_sum,
    business_key,
    clean_header_name,
    normalize_date,
    normalize_number,
    null_as_zero_sum,
    row_fingerprint,
    technology_mix,
)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_numbers_accept_plain_forms(spark):
    assert _one(spark, ["8", "-1.5", "1e3", "  2  ", "\t3.25\n", "-0.0", "1E-2"], normalize_number) == [
        8.0, -1.5, 1000.0, 2.0, 3.25, -0.0, 0.01]


def test_numbers_reject_other_forms(spark):
    bad = [".5", "5.", "+1", "1,000", "NaN", "N/A", "", "TBD", "-", "13.2kV", None, "1 2"]
    assert _one(spark, bad, normalize_number) == [None] * len(bad)


def test_dates_in_three_shapes(spark):
    good = ["2023-01-05", "2023/01/05 00:00:00", "1/5/2023 0:00", "01/05/2023"]
    assert _one(spark, good, normalize_date) == [dt.date(2023, 1, 5)] * 4


def test_dates_other_shapes_and_impossible_dates_are_null(spark):
    bad = ["2023-1-5", "1/5/23", "2023-01-05T00:00:00", " 2023-01-05", "", None, "2023-02-30",
           "13/1/2023", "2025-3-4"]
    assert _one(spark, bad, normalize_date) == [None] * len(bad)


def test_header_names_trim_then_drop_byte_order_mark(spark):
    assert _one(spark, ["\ufeffDER_ID", "  feeder_voltage ", "Keep Inner", "\ufeff Name"],
                clean_header_name) == ["DER_ID", "feeder_voltage", "Keep Inner", " Name"]


def test_fingerprint_is_unambiguous(spark):
    rows = [(None, "a"), ("", "a"), ("a|", "b"), ("a", "|b"), ("\\N", "a"), ("x", "y"), ("x", "y")]
    df = spark.createDataFrame(rows, "a string, b string")
    hashes = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert len(set(hashes[:6])) == 6
    assert hashes[5] == hashes[6]
    assert all(len(h) == 64 and h == h.lower() for h in hashes)


def test_business_key_with_null_id(spark):
    df = spark.createDataFrame([("U1", None), ("U2", " id "), ("U1", "Ä|x")], "u string, i string")
    assert [r[0] for r in df.select(business_key("u", "i")).collect()] == ["U1", "U2| id ", "U1|Ä|x"]


def test_technology_mix_keeps_positive_values(spark):
    cols = [("SolarPV", "SOLAR"), ("Wind", "WIND"), ("Hydro", "HYDRO"), ("Other", "OTHER")]
    df = spark.createDataFrame([("2", "0", "-1", None), (None, "N/A", "", "0")],
                               "SolarPV string, Wind string, Hydro string, Other string")
    out = [r[0] for r in df.select(technology_mix(cols)).collect()]
    assert out == [{"SOLAR": 2.0}, {}]


def test_null_as_zero_sum(spark):
    df = spark.createDataFrame([(None, None), ("1.5", "N/A"), (" 2 ", "3")], "a string, b string")
    assert [r[0] for r in df.select(null_as_zero_sum("a", "b")).collect()] == [0.0, 1.5, 5.0]


def test_rounded_sum_keeps_values_beyond_decimals(spark):
    df = spark.createDataFrame([(1e27,), (5.0,), (None,)], "v double")
    assert df.agg(rounded_sum("v", 3)).first()[0] == 1e27 + 5
    assert df.where("v < 10").agg(rounded_sum("v", 3)).first()[0] == 5.0
    assert df.where("v is null").agg(rounded_sum("v", 3)).first()[0] is None


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("8\x85",), ("8 ",), ("8\n",)], "t string")
    assert [r[0] for r in df.select(normalize_number("t")).collect()] == [None, None, 8.0]
