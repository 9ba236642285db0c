"""Tests for scalar functions, evaluated in a session with a non-UTC time zone."""

from datetime import datetime

import pytest

from tests.builders import make_df, to_epoch_seconds
from tests.compare import collect_tuples
from tramyard.feeds import EFFECT, to_spark_type
from tramyard.functions import fields, geo, times

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 5, 120)


def evaluate(spark, expression: str, data_type: str, values: list) -> list:
    df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return [value for _, value in collect_tuples(df, "n", f"{expression} AS result")]


def test_parse_entity_id(spark):
    valid = {"007": 7, " +5 ": 5, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = [None, "", "1.5", "a1", "2147483648", "\t1", "1\n", "- 1", "٣"]
    results = evaluate(spark, fields.parse_entity_id("x"), "string", [*valid, *invalid])
    assert results == [*valid.values()] + [None] * len(invalid)


def test_enum_name_falls_back_to_default(spark):
    names = evaluate(spark, fields.enum_name("x", EFFECT), "int", [4, None, 0, 99])
    assert names == ["DETOUR"] + ["UNKNOWN_EFFECT"] * 3


@pytest.mark.parametrize("fallback", [False, True])
def test_select_translation(spark, fallback):
    cases = [
        ([], None),
        ([("A", "en")], "A"),
        ([(None, "en")], ""),
        ([("A", "en"), ("B", "it"), ("C", "it")], "B"),
        ([("A", None), (None, "it")], ""),
        ([("A", "IT"), ("B", "it-IT")], None),
        ([("A", "en"), ("B", None), ("C", "")], "C" if fallback else None),
    ]
    values = [None, *({"translation": translations} for translations, _ in cases)]
    expression = fields.select_translation("x", "'it'", fallback)
    expected = [None, *(text for _, text in cases)]
    assert evaluate(spark, expression, to_spark_type("Translated"), values) == expected


def test_literal_preserves_special_characters(spark):
    for text in ["it's", "a\\'b", "\\", "x\ny", '"; --', "${env:HOME}"]:
        assert evaluate(spark, fields.literal(text), "int", [0]) == [text]


def test_feed_time(spark):
    values = [
        None,
        to_epoch_seconds(DST_GAP_TIME),
        times.MAX_EPOCH_SECONDS,
        times.MAX_EPOCH_SECONDS + 1,
        -(2**63),
    ]
    assert evaluate(spark, times.feed_time("x"), "bigint", values) == [
        datetime(1970, 1, 1),
        DST_GAP_TIME.replace(microsecond=0),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (times.epoch_seconds("x"), to_epoch_seconds(DST_GAP_TIME)),
        (times.truncate_to_hour("x"), datetime(2025, 3, 9, 2)),
        (times.hour_of_day(times.epoch_seconds("x")), 2),
        (
            times.format_time_template("%Y/%m/%d/%H%M%S.%f", "x"),
            "2025/03/09/023005.120",
        ),
        (times.format_time_template("%H o'clock %x", "x"), "02 o'clock %x"),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, expression, expected):
    assert evaluate(spark, expression, "timestamp_ntz", [DST_GAP_TIME]) == [expected]


def test_service_start(spark):
    valid = [("20240229", "7:05:09"), ("20250309", "26:30:00")]
    invalid = [
        ("20250229", "7:05:09"),
        ("2025-03-09", "7:05:09"),
        ("20250309", "7:60:00"),
        (None, ""),
    ]
    start_times = evaluate(
        spark,
        times.service_start("x.d", "x.t"),
        "struct<d: string, t: string>",
        valid + invalid,
    )
    assert start_times == [
        to_epoch_seconds(datetime(2024, 2, 29, 7, 5, 9)),
        to_epoch_seconds(datetime(2025, 3, 10, 2, 30)),
        *[None] * len(invalid),
    ]


def test_haversine_uses_shortest_path_across_antimeridian(spark):
    distance_expr = geo.haversine_metres("0", "179.5D", "0", "x")
    assert evaluate(spark, distance_expr, "double", [179.5, -179.5, -0.5, None]) == [
        0,
        pytest.approx(111_194.93),
        pytest.approx(20_015_086.8),
        None,
    ]
