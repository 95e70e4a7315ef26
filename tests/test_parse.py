"""Text parsing: lenient doubles, truncating ints, list and geo-point text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from listingkit.functions.parse import (
    lenient_double,
    parse_number_list,
    parse_string_list,
    split_geo_text,
    truncating_int,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3", 3),
        (" 3 ", 3),
        ("2.5", 2),
        (" 2.5", 2),
        ("-2.9", -2),
        ("-3", -3),
        (".5", 0),
        ("1e3", None),
        ("6.5e6", None),
        ("1_000", None),
        ("5d", None),
        ("NaN", None),
        ("3000000000", None),
        ("99999999999", None),
        ("N/A", None),
        ("", None),
        ("1,200", None),
        ("10+", None),
        ("Studio", None),
        ("3 BR", None),
        (None, None),
    ],
)
def test_truncating_int(spark, text, expected):
    assert _one(spark, truncating_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3", 3.0),
        (" 2500000 ", 2500000.0),
        ("2.5", 2.5),
        ("-2.9", -2.9),
        (".5", 0.5),
        ("1e3", 1000.0),
        ("6.5e6", 6500000.0),
        ("3000000000", 3.0e9),
        ("1_000", None),
        ("5d", None),
        ("4,500,000", None),
        ("120 sqm", None),
        ("N/A", None),
        ("", None),
        ("Price on request", None),
        (None, None),
    ],
)
def test_lenient_double(spark, text, expected):
    assert _one(spark, lenient_double, text) == expected


def test_lenient_double_nan(spark):
    assert math.isnan(_one(spark, lenient_double, "NaN"))
    assert math.isnan(_one(spark, lenient_double, " nan "))


@pytest.mark.parametrize(
    "text, expected",
    [
        ('["house","detached"]', ["house", "detached"]),
        ("['a','b']", ["a", "b"]),
        ("['it\\'s', \"say \\\"hi\\\"\"]", ["it's", 'say "hi"']),
        ("[]", []),
        ('[ "villa" , "villa" ]', ["villa", "villa"]),
        ("[N/A, N/A]", None),
        ('["a",]', None),
        ('("a",)', None),
        ("[None]", None),
        ("__import__('os').system('x')", None),
        ("", None),
    ],
)
def test_parse_string_list(spark, text, expected):
    assert _one(spark, parse_string_list, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[14.6,121.0]", [14.6, 121.0]),
        ('["14.6", "121"]', [14.6, 121.0]),
        ("[14.5]", [14.5]),
        ("[\t]", []),
        ("[1,2,3]", [1.0, 2.0, 3.0]),
        ("[N/A, N/A]", None),
        ("[None]", None),
        ("(14.6, 121.0)", None),
        ("", None),
    ],
)
def test_parse_number_list(spark, text, expected):
    assert _one(spark, parse_number_list, text) == expected


@pytest.mark.parametrize("text", ["14.5,121", "[14.5,121]", " [ 14.5 , 121 ] "])
def test_split_geo_text(spark, text):
    row = spark.createDataFrame([(text,)], "g string").select(*[c.alias(f"c{i}") for i, c in enumerate(split_geo_text("g"))]).first()
    assert (row["c0"], row["c1"]) == (14.5, 121.0)


def test_parsing_ignores_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert _one(spark, truncating_int, "10+") is None
            assert _one(spark, lenient_double, "N/A") is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
