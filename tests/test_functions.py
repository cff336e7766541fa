"""Tests for the column expression helpers."""

import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions import geometry, times
from furrow.functions.documents import is_object, parse_document, extract_path
from furrow.functions.indices import INDICES
from furrow.functions.text import matches_name, raw_zone_path
from tests.building import parse_ts, make_df
from tests.comparing import collect_sorted


def evaluate(spark, expr_fn, values, data_type="string") -> dict:
    """Apply a column expression and return a mapping of input values to results."""
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", expr_fn(F.col("value"))).collect())


def test_parse_document_requires_exactly_one_json_value(spark):
    valid = [
        '{"a": 1}',
        ' {\n"a": 1}\n',
        "[]",
        "null",
        "3",
        '"text"',
        '{"a": 1, "a": 2}',
    ]
    # Synthetic, deliberately malformed JSON.
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "1,2",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": 1,}', "<html></html>"]
    actual = evaluate(
        spark, lambda text: parse_document(text).isNotNull(), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_extract_path_is_case_sensitive_and_uses_last_duplicate_key(spark):
    expected = {
        '{"a": 1, "a": 2}': "2",
        '{"A": 1}': None,
        '{"a": null}': None,
        "[1]": None,
    }
    actual = evaluate(
        spark, lambda text: extract_path(parse_document(text), ".a", "string"), expected
    )
    assert actual == expected


def test_is_object_matches_only_json_objects(spark):
    expected = {"{}": True, "[{}]": False, '"{}"': False, "null": False, None: False}
    assert (
        evaluate(spark, lambda text: is_object(parse_document(text)), expected)
        == expected
    )


def test_parse_wall_clock_drops_offsets_and_rejects_invalid_timestamps(spark):
    expected = {
        "2025-03-01T05:00:00+02:00": parse_ts("2025-03-01 05:00"),
        "2025-03-30T02:30:00Z": parse_ts("2025-03-30 02:30"),
        "2025-03-01T05:00": parse_ts("2025-03-01 05:00"),
        "2025-03-01 05:00:00.25-0130": parse_ts("2025-03-01 05:00:00.25"),
        **dict.fromkeys(
            ["2025-02-30T07:00:00", "2025-03-01", "2025-03-01T25:00:00", "now", None]
        ),
        "0000-01-01T00:00:00": None,
    }
    assert evaluate(spark, times.parse_wall_clock, expected) == expected


def test_hour_arithmetic_ignores_session_time_zone_dst(spark):
    timestamps = [
        parse_ts("2025-03-30 02:30:00.000001"),
        parse_ts("2025-10-26 02:59"),
        parse_ts("1969-12-31 23:30"),
    ]
    hour_starts = evaluate(
        spark,
        lambda ts: times.epoch_hour_to_timestamp(times.epoch_hour(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert hour_starts == {ts: ts.replace(minute=0, microsecond=0) for ts in timestamps}
    epoch_micros = evaluate(spark, times.micros, timestamps, "timestamp_ntz")
    assert epoch_micros == {
        ts: (ts - times.EPOCH) // datetime.resolution for ts in timestamps
    }


def test_parse_point_returns_coordinates_or_null(spark):
    valid = {
        "POINT(18.69 45.55)": (18.69, 45.55),
        "POINT ( -1.5 \t2 )": (-1.5, 2),
        "POINT(1.5 2) moved": (1.5, 2),
        "POINT(.5 5.)": (0.5, 5),
        "POINT(200 -100)": (200, -100),
    }
    invalid = [
        None,
        "",
        "point(1 2)",
        " POINT(1 2)",
        "SRID=4326;POINT(1 2)",
        "POINT(1e3 2)",
    ]
    invalid += [
        "POINT(1 2 3)",
        "POINT(1.2.3 2)",
        "POINT(+1 2)",
        "POINT(1, 2)",
        "POINT(- .)",
    ]
    invalid += ["POINT(1-2 3)", "POINT(١ ٢)", "POINT EMPTY"]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, geometry.parse_point, expected) == expected


def test_area_hectares_returns_polygon_area_or_null(spark):
    square = "(0 0,0.01 0,0.01 0.01,0 0.01,0 0)"
    hole = "(0 0,0 0.005,0.005 0.005,5e-3 0,0 0)"
    hectares = 1111.95**2 / 10_000
    angles = np.linspace(0, math.tau, 20_000, endpoint=False)
    circle = ",".join(
        f"{0.01 * math.cos(a):.9f} {0.01 * math.sin(a):.9f}" for a in [*angles, 0]
    )
    expected = {
        f"POLYGON({square})": hectares,
        f" POLYGON (\n{square} , {hole} ) ": 0.75 * hectares,
        f"MULTIPOLYGON(({square},{hole}),({square}))": 1.75 * hectares,
        f"POLYGON(({circle}))": math.pi * hectares,
    }
    invalid = [
        None,
        "POLYGON EMPTY",
        f"polygon({square})",
        f"POLYGON({square}",
        "POINT(1 2)",
    ]
    invalid += [
        "POLYGON((0 0,1 0,1 1,0 1))",
        "POLYGON((0 0,1 1,0 0))",
        f"POLYGON({square}) x",
    ]
    invalid += [
        "POLYGON((0 0 0,1 0 0,1 1 0,0 0 0))",
        f"POLYGON({square},(0 0,1 0,1 1,0 1))",
    ]
    expected |= dict.fromkeys(invalid)
    actual = evaluate(
        spark, lambda wkt: geometry.area_hectares(geometry.parse_rings(wkt)), expected
    )
    assert actual == pytest.approx(expected)


def test_name_matching_and_raw_zone_path_rewriting(spark):
    expected_matches = {" SOWING  ": True, "Sowing": True, "Sow ing": False, None: None}
    assert (
        evaluate(spark, lambda name: matches_name(name, "Sowing"), expected_matches)
        == expected_matches
    )
    expected_paths = {
        "/landing/a/landing/b": "/raw_zone/a/raw_zone/b",
        "/Landing/": "/Landing/",
        None: None,
    }
    assert evaluate(spark, raw_zone_path, expected_paths) == expected_paths


_BAND_VALUES = st.floats(-2, 2, width=32, allow_subnormal=False) | st.sampled_from(
    [0.25, -0.25, math.nan]
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(_BAND_VALUES, _BAND_VALUES), min_size=50, max_size=200))
def test_vegetation_indices_match_numpy_float32_exactly(spark, pixels):
    pixels = [
        (0.0, 0.0),
        (-0.25, 0.25),
        (0.25, -0.25),
        (-0.25, -0.25),
        (math.inf, 1.0),
        *pixels,
    ]
    red, infrared = np.array(pixels, np.float32).T
    with np.errstate(all="ignore"):
        weighted_infrared = np.float32(0.1) * infrared
        expected = [
            (infrared - red) / (infrared + red),
            (infrared - red) * np.float32(1.5) / (infrared + red + np.float32(0.5)),
            (weighted_infrared - red) / (weighted_infrared + red),
        ]
    schema = {"n": "int", "red": "float", "infrared": "float"}
    pixels_df = make_df(spark, schema, [(n, *pixel) for n, pixel in enumerate(pixels)])
    index_cols = [
        index_fn(pixels_df.red, pixels_df.infrared).alias(name)
        for name, index_fn in INDICES.items()
    ]
    np.testing.assert_array_equal(
        np.array(collect_sorted(pixels_df.select("n", *index_cols))).T[1:], expected
    )
