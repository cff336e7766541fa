"""Tests for parsing, validating and flattening payloads. Malformed payloads are synthetic."""

import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest

from furrow.feeds import SOIL, SOIL_CLIMATE, WEATHER
from furrow.functions.documents import NUMBER_PATTERN
from furrow.operators.payloads import (
    flatten_hours,
    get_latest_readings,
    parse_payloads,
    get_quarantine_rows,
    pivot_soil_profiles,
)
from tests.building import (
    parse_ts,
    make_df,
    hour,
    make_hourly_payload,
    make_soil_payload,
    make_temperature_payload,
)
from tests.comparing import collect_sorted

NOON = "2025-03-01T12:00:00Z"

HOURLY_REJECT_REASONS = {
    None: "not_json",
    "": "not_json",
    '[{"hours": []}]': "not_json",
    '{"hours": []} {"hours": []}': "not_json",
    '{"hours": [{"time": ': "not_json",
    '{"hours": {}}': "bad_shape",
    '{"hours": "[]"}': "bad_shape",
    make_hourly_payload(hour(NOON, humidity="n/a")): "bad_number",
    make_hourly_payload(hour(NOON, humidity="")): "bad_number",
    make_hourly_payload(hour(NOON, humidity="1,5")): "bad_number",
    make_hourly_payload(hour(NOON, humidity="NaN")): "bad_number",
    make_hourly_payload(hour(NOON, humidity=True)): "bad_number",
    make_hourly_payload(hour(NOON, humidity=[1])): "bad_number",
    make_hourly_payload(
        hour("soon", humidity=1e12), hour(NOON, pressure="x")
    ): "bad_number",
    make_hourly_payload(
        hour(NOON, humidity=1e12), hour("2025-02-30T00:00:00Z")
    ): "bad_time",
    make_hourly_payload(hour("2025-03-01")): "bad_time",
    make_hourly_payload(hour(1740830400)): "bad_time",
    make_hourly_payload(hour(NOON, humidity=1e12)): "out_of_range",
    make_hourly_payload(hour(NOON, humidity=-1e300)): "out_of_range",
    make_hourly_payload(hour(NOON, humidity="999999999999.9999995")): "out_of_range",
    '{"hours": [{"humidity": {"sg": 999999999999.9999994}}]}': None,
    "{}": None,
    '{"hours": null}': None,
    '{"Hours": 1}': None,
    '{"hours": [1, null, {"humidity": 3}]}': None,
    make_hourly_payload(
        hour(None, Humidity="x", windSpeed="x", pressure=None, humidity=1e-300)
    ): None,
}


def layers(value) -> str:
    return json.dumps({"properties": {"layers": value}})


SOIL_REJECT_REASONS = {
    None: "not_json",
    "null": "not_json",
    layers({}): "bad_shape",
    layers([{"name": "sand"}, {"name": "clay", "depths": 5}]): "bad_shape",
    make_soil_payload(clay=[("0-5cm", "n/a")], sand=[("0-5cm", 1e9)]): "bad_number",
    make_soil_payload(clay=[("0-5cm", 9999.95)]): "out_of_range",
    make_soil_payload(clay=[("0-5cm", 5), ("0-5cm", -10000)]): "out_of_range",
    make_soil_payload(bdod=[("0-5cm", 1e50)]): "out_of_range",
    make_soil_payload(clay=[("0-5cm", 9999.949)], bdod=[("0-5cm", "99999")]): None,
    make_soil_payload(CLAY=[("0-5cm", "n/a")], ocd=[("0-5cm", 1e9)]): None,
    layers([{"name": "ocd", "depths": 5}, {"name": "clay", "depths": None}]): None,
    layers([{"name": "soc"}, 7]): None,
    '{"properties": 1}': None,
    '{"detail": "not found"}': None,
}


@pytest.mark.parametrize(
    "feed, expected", [(WEATHER, HOURLY_REJECT_REASONS), (SOIL, SOIL_REJECT_REASONS)]
)
def test_quarantine_records_first_failed_check_and_raw_payload(spark, feed, expected):
    payloads_df = make_df(
        spark, feed.table, [{feed.payload: payload} for payload in expected]
    )
    quarantine_df = get_quarantine_rows(parse_payloads(payloads_df, feed), feed)
    assert dict(collect_sorted(quarantine_df, "payload", "reason")) == {
        payload: reason for payload, reason in expected.items() if reason
    }


def parse_weather_in_python(payload: str) -> list[tuple] | None:
    """Parse (time, humidity) pairs with Python's JSON parser; return None for an invalid payload."""

    def get_field(value, key: str):
        return value.get(key) if isinstance(value, dict) else None

    def parse_humidity(value) -> Decimal | None:
        if value is None:
            return None
        if not re.fullmatch(rf"\s*{NUMBER_PATTERN}\s*", str(value)):
            raise ValueError(value)
        return Decimal(value).quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=18))

    def parse_time(value):
        return (
            None if value is None else {NOON: parse_ts("2025-03-01 12:00")}[str(value)]
        )

    try:
        document = json.loads(
            payload, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
        hours = get_field(document, "hours")
        if not isinstance(document, dict) or not isinstance(hours, list | None):
            return None
        return [
            (
                parse_time(get_field(element, "time")),
                parse_humidity(get_field(get_field(element, "humidity"), "sg")),
            )
            for element in hours or []
        ]
    except (ValueError, KeyError, ArithmeticError):
        return None


def test_parser_matches_python_reference_on_fuzzed_payloads(spark):
    valid_payload = make_hourly_payload(
        hour(NOON, humidity=1.2345675), hour(NOON, humidity="-2", other=[])
    )
    tokens = re.findall(r'"[^"]*"|[\d.]+|\S', valid_payload)
    fuzz_tokens = [
        *tokens,
        "",
        "null",
        "true",
        "NaN",
        "{}",
        "[]",
        "1e3",
        "1e13",
        "5E-7",
        "01",
        "'sg'",
    ]
    fuzz_tokens += [
        '"1,5"',
        '"1\\u002c5"',
        '" 7 "',
        '""',
        '"\\u0073g"',
        '"SG"',
        '"seal"',
        "\n",
        '"\t"',
    ]
    rng, payloads = Random(4), set()
    while len(payloads) < 6000:
        mutated = list(tokens)
        for index in rng.sample(range(len(tokens)), rng.choice([1, 1, 2])):
            mutated[index] = rng.choice(["", "", mutated[index]]) + rng.choice(
                fuzz_tokens
            )
        payloads.add("".join(mutated))

    payload_by_id = dict(enumerate(sorted(payloads)))
    payloads_df = make_df(
        spark, "meteo_data", [(n, 1, payload) for n, payload in payload_by_id.items()]
    )
    for row in parse_payloads(payloads_df, WEATHER).collect():
        readings = [
            (element.meteo_time, element.humidity) for element in row.readings or []
        ]
        payload = payload_by_id[row.meteo_landing_id]
        assert (None if row.reason else readings) == parse_weather_in_python(
            payload
        ), payload


def test_hourly_readings_keep_local_time_and_round_half_away_from_zero(spark):
    payload = make_hourly_payload(
        hour(
            "2025-01-01T00:00:00+00:00",
            airTemperature=-1.0000005,
            humidity=90,
            pressure=1.5e-5,
        ),
        hour("2025-01-01T05:00:00+02:00", airTemperature="2.5", humidity=None),
        {"precipitation": {"other": 1}},
    )
    payloads_df = make_df(
        spark, "meteo_data", [(1, 1, payload, "2025-01-02"), (2, 1, "{", "2025-01-02")]
    )
    hourly_df = flatten_hours(parse_payloads(payloads_df, WEATHER))
    assert collect_sorted(hourly_df, "hour_index", "meteo_time", *WEATHER.measures) == [
        (
            0,
            parse_ts("2025-01-01 00:00"),
            Decimal("-1.000001"),
            90,
            None,
            Decimal("0.000015"),
        ),
        (1, parse_ts("2025-01-01 05:00"), Decimal("2.5"), None, None, None),
        (2, None, None, None, None, None),
    ]


def test_soil_climate_feed_parses_only_its_own_measures(spark):
    measures = dict(zip(SOIL_CLIMATE.columns, [1, 2, 3, 4]), airTemperature="ignored")
    payloads_df = make_df(
        spark, "agro_meteo_data", [(1, 1, make_hourly_payload(hour(NOON, **measures)))]
    )
    hourly_df = flatten_hours(parse_payloads(payloads_df, SOIL_CLIMATE))
    assert collect_sorted(hourly_df, *SOIL_CLIMATE.measures) == [(1, 2, 3, 4)]


def test_deduplication_keeps_latest_reading_including_nulls(spark):
    duplicate_hour_payload = make_hourly_payload(
        hour(NOON, airTemperature=3), hour(NOON, airTemperature=4), hour(None)
    )
    rows = [
        (9, 1, make_temperature_payload("2025-03-01 12:00", 1, 1), "2025-03-02"),
        (1, 1, make_temperature_payload("2025-03-01 12:00", 2, None), "2025-03-03"),
        (2, 1, duplicate_hour_payload, "2025-03-03"),
        (2, 1, duplicate_hour_payload, "2025-03-03"),
    ]
    hourly_df = flatten_hours(
        parse_payloads(make_df(spark, "meteo_data", rows), WEATHER)
    )
    assert collect_sorted(
        get_latest_readings(hourly_df), "meteo_time", "air_temperature"
    ) == [
        (parse_ts("2025-03-01 12:00"), 4),
        (parse_ts("2025-03-01 13:00"), None),
    ]


@pytest.mark.parametrize("ignored_mean", [400, "n/a"])
def test_soil_profiles_scale_values_and_keep_max_mean(spark, ignored_mean):
    valid_payload = make_soil_payload(
        bdod=[("0-5cm", 100.5), ("15-30cm", None)],
        clay=[("0-5cm", 287), ("0-5cm", "290"), (None, -0.05)],
        ocd=[("30-60cm", ignored_mean)],
    )
    invalid_payload = make_soil_payload(clay=[("0-5cm", 999), ("0-5cm", "?")])
    payloads_df = make_df(
        spark,
        "soil_data",
        [(1, valid_payload), (1, valid_payload), (1, invalid_payload)],
    )
    profiles_df = pivot_soil_profiles(parse_payloads(payloads_df, SOIL))
    assert collect_sorted(profiles_df, "soil_depth", "bdod", "clay", "sand") == [
        (None, None, Decimal("-0.01"), None),
        ("0-5cm", Decimal("1.01"), 29, None),
        ("15-30cm", None, None, None),
    ]


NUMBER_REJECT_REASONS = {
    "1e400": "out_of_range",
    "1e20000000": "out_of_range",
    '"-1E+99999999999999999999"': "out_of_range",
    "9" * 100_000: "out_of_range",
    '"１２"': "bad_number",
    '"1e"': "bad_number",
    "1e-20000000": 0,
    "0e999": 0,
    "0." + "0" * 60 + "12e63": 120,
    '" +.5e1 "': 5,
    "-12.3449999999999999999999999999999999999999999999e0": Decimal("-12.3449999999"),
    "123456789012.1234565e0": Decimal("123456789012.1234565"),
    "123456789012.1234565": Decimal("123456789012.1234565"),
    "100.5": Decimal("100.5"),
}


@pytest.mark.parametrize(
    "feed", [WEATHER, SOIL_CLIMATE, SOIL], ids=lambda feed: feed.name
)
def test_numbers_parse_exactly_with_or_without_escapes_in_other_fields(spark, feed):
    if feed is SOIL:
        template, column = make_soil_payload(bdod=[("0-5cm", "?")]), "value"
        divisor, unit, limit = 100, Decimal("0.01"), 1000
    else:
        key, column = next(iter(feed.columns.items()))
        template = make_hourly_payload(hour(NOON, **{key: "?"}))
        divisor, unit, limit = 1, Decimal("1e-6"), 10**12

    def compute_expected(number) -> str | Decimal:
        if isinstance(number, str):
            return number
        value = (Decimal(number) / divisor).quantize(unit, ROUND_HALF_UP)
        return value if abs(value) < limit else "out_of_range"

    payloads = [template.replace('"?"', number) for number in NUMBER_REJECT_REASONS]
    payloads += ['{"note": "\\u00e9 \\" 1", ' + payload[1:] for payload in payloads]
    rows = [
        {feed.source_column: n, feed.payload: payload}
        for n, payload in enumerate(payloads)
    ]
    parsed_rows = parse_payloads(make_df(spark, feed.table, rows), feed).collect()
    result = {
        row[feed.source_column]: row.reason or row.readings[0][column]
        for row in parsed_rows
    }
    assert result == dict(
        enumerate([*map(compute_expected, NUMBER_REJECT_REASONS.values())] * 2)
    )
