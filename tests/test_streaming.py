"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from furrow.schemas import SOURCE_TABLES
from furrow.sources.stored import StoredTable
from furrow.streaming.conditions import DailyWeather, FrostEvents, LatestSoilClimate
from furrow.streaming.payloads import FeedPairing, HourlyFlattening, RawPromotion
from furrow.streaming.runs import read_stream
from furrow.streaming.scenes import SceneStatistics
from furrow.streaming.tasks import TaskTotals
from tests.building import (
    make_arrow_table,
    parse_ts,
    make_df,
    hour,
    make_hourly_payload,
    image,
    make_sidecar,
    make_temperature_payload,
)
from tests.comparing import collect_sorted
from tests.stopping import stopping_at


class LandingZone:
    """Input directories for streaming jobs, one per source table."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()
        for table in SOURCE_TABLES:
            (folder / table).mkdir(parents=True)

    def deliver(self, table: str, *rows) -> None:
        path = self.folder / table / f"{next(self.numbers)}.parquet"
        pq.write_table(make_arrow_table(SOURCE_TABLES[table], rows), path)

    def run(self, job, *inputs, stop_at: str | None = None) -> None:
        """Process pending files; with ``stop_at``, fail once writing that table, then restart."""

        def run_once() -> None:
            job.start(*map(self._open, inputs)).awaitTermination()

        if stop_at:
            expect_failure = pytest.raises(
                StreamingQueryException, match="stopped while writing"
            )
            with stopping_at(stop_at), expect_failure:
                run_once()
        run_once()

    def _open(self, table):
        is_name = isinstance(table, str)
        return (
            read_stream(self.spark, str(self.folder / table), table)
            if is_name
            else table
        )


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_raw_promotion_deduplicates_payloads(spark, inbox, folder):
    job = RawPromotion(spark, folder)
    payload = (5, 1, "{", "2025-03-01")
    inbox.deliver("meteo_data", payload, payload)
    inbox.run(job, "meteo_data")
    inbox.deliver("meteo_data", payload, (5, 2, None, "2020-01-01"))
    inbox.run(job, "meteo_data", stop_at="meteo_data")
    assert collect_sorted(job.raw().read(), "meteo_location_id", "meteo_data") == [
        (1, "{"),
        (2, None),
    ]


def test_restart_between_quarantine_and_hourly_writes_adds_no_duplicates(
    spark, inbox, folder
):
    job = HourlyFlattening(spark, folder)
    valid_row = (1, 1, make_temperature_payload("2025-03-01", 7), "2025-03-02")
    inbox.deliver("meteo_data", valid_row, valid_row, (2, 1, "{", "2025-03-02"))
    inbox.run(job, "meteo_data", stop_at="hourly_meteo_data")
    assert collect_sorted(job.hours().read(), "air_temperature") == [(7,), (7,)]
    assert collect_sorted(job.quarantine().read(), "reason", "payload") == [
        ("not_json", "{")
    ]


def test_daily_extremes_apply_revisions_and_ignore_late_originals(spark, inbox, folder):
    job = DailyWeather(spark, folder)
    inbox.deliver(
        "meteo_data",
        (2, 1, make_temperature_payload("2025-03-31 22:00", -9, 5, 1), "2025-04-02"),
    )
    inbox.run(job, "meteo_data")
    inbox.deliver(
        "meteo_data",
        (3, 1, make_temperature_payload("2025-03-31 22:00", 3), "2025-04-03"),
    )
    inbox.deliver(
        "meteo_data",
        (1, 1, make_temperature_payload("2025-03-31 23:00", 40), "2025-04-01"),
    )
    inbox.run(job, "meteo_data", stop_at="daily_weather")
    assert collect_sorted(job.days().read()) == [
        (1, date(2025, 3, 31), 2, 3, 5, None),
        (1, date(2025, 4, 1), 1, 1, 1, None),
    ]
    assert job.readings().stored_periods() == ["2025-03-31", "2025-04-01"]


def test_daily_weather_rereads_only_previous_batches(spark, inbox, folder, monkeypatch):
    job = DailyWeather(spark, folder)
    original_read = StoredTable.read
    row_counts = []

    def spy_read(table, periods=None):
        df = original_read(table, periods)
        if table == job.readings():
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    for landing_id, values in enumerate([(1, 2), (3, 4, 5)]):
        inbox.deliver(
            "meteo_data",
            (
                landing_id,
                1,
                make_temperature_payload("2025-03-01", *values),
                "2025-03-02",
            ),
        )
        inbox.run(job, "meteo_data")
    assert row_counts == [0, 2]
    assert collect_sorted(job.days().read()) == [(1, date(2025, 3, 1), 3, 3, 5, None)]


def test_daily_weather_ignores_duplicates_bad_payloads_and_null_locations(
    spark, inbox, folder
):
    job = DailyWeather(spark, folder)
    payload = make_temperature_payload("2024-12-31 23:00", 1, 2)
    batches = [
        [(1, 1, payload, "2025-01-02")] * 2 + [(2, None, payload, "2025-01-02")],
        [(3, 1, "{", "2025-01-03"), (4, 1, None, "2025-01-03")],
        [
            (1, 1, payload, "2025-01-02"),
            (5, 2, make_temperature_payload("2025-01-20", 7), None),
        ],
    ]
    for rows in batches:
        inbox.deliver("meteo_data", *rows)
        inbox.run(job, "meteo_data")
    assert collect_sorted(job.days().read()) == [
        (1, date(2024, 12, 31), 1, 1, 1, None),
        (1, date(2025, 1, 1), 1, 2, 2, None),
        (2, date(2025, 1, 20), 1, 7, 7, None),
    ]
    assert job.readings().read().count() == 9


def test_latest_soil_climate_ignores_late_payload_for_earlier_hours(
    spark, inbox, folder
):
    def make_row(landing_id: int, location_id: int, time: str) -> tuple:
        payload = make_hourly_payload(hour(time, soilMoisture=landing_id))
        return landing_id, location_id, payload, f"2025-04-0{landing_id}"

    job = LatestSoilClimate(spark, folder)
    inbox.deliver(
        "agro_meteo_data", *(make_row(1, n, "2025-03-02T00:00") for n in (1, 2, 3))
    )
    inbox.run(job, "agro_meteo_data")
    inbox.deliver("agro_meteo_data", make_row(2, 1, "2025-03-01T00:00"))
    inbox.deliver("agro_meteo_data", make_row(2, 2, "2025-03-02T00:00"))
    inbox.run(job, "agro_meteo_data", stop_at="latest_soil_climate")
    current = collect_sorted(job.current().read(), "meteo_location_id", "soil_moisture")
    assert current == [(1, 1), (2, 2), (3, 1)]


def test_feeds_are_paired_regardless_of_arrival_delay(spark, inbox, folder):
    job = FeedPairing(spark, folder)
    payload = make_temperature_payload("2025-03-01 23:00", 1, 1)
    inbox.deliver(
        "meteo_data", (1, 1, payload, "2025-03-05"), (2, 2, payload, "2025-03-05")
    )
    inbox.run(job, "meteo_data", "agro_meteo_data")
    inbox.deliver("meteo_data", (3, 1, payload, "2025-03-02"))
    inbox.deliver(
        "agro_meteo_data", (1, 1, payload, "2026-01-01"), (2, 2, "{}", "2025-03-02")
    )
    inbox.run(job, "meteo_data", "agro_meteo_data", stop_at="feed_pairs")
    assert collect_sorted(job.pairs().read()) == [
        (
            1,
            date(2025, 3, 1),
            parse_ts("2025-03-02"),
            parse_ts("2026-01-01"),
            parse_ts("2026-01-01"),
        ),
        (2, date(2025, 3, 1), parse_ts("2025-03-05"), None, None),
    ]


@pytest.mark.parametrize("stop_at", ["frost_events", "frosty_times"])
def test_late_reading_merges_frost_events_across_months(spark, inbox, folder, stop_at):
    job = FrostEvents(spark, folder)
    start = "2025-03-31 22:00"
    inbox.deliver(
        "meteo_data",
        (1, 1, make_temperature_payload(start, -1, -1, 0, -2, 3, -1), "2025-04-02"),
    )
    inbox.run(job, "meteo_data")
    inbox.deliver(
        "meteo_data",
        (2, 1, make_temperature_payload("2025-04-01", -1, -5, 3, 3), "2025-04-03"),
    )
    inbox.run(job, "meteo_data", stop_at=stop_at)
    assert collect_sorted(job.events().read()) == [
        (1, parse_ts(start), parse_ts("2025-04-01 01:00"), 4, -5),
        (1, parse_ts("2025-04-01 03:00"), parse_ts("2025-04-01 03:00"), 1, -1),
    ]


def test_scene_is_pending_until_metadata_image_and_sidecar_arrive(spark, inbox, folder):
    job = SceneStatistics(spark, folder)
    tables = ("satellite_metadata", "scene_files")
    inbox.deliver(
        "satellite_metadata", (1, 1, "/image", "/meta"), (2, 1, "/never", "/meta")
    )
    inbox.deliver("scene_files", ("/image", image((0.25, 0.75))), ("/empty", b""))
    inbox.run(job, *tables)
    assert job.indices().read().isEmpty() and job.waiting().read().count() == 2

    inbox.deliver("scene_files", ("/meta", make_sidecar()))
    inbox.deliver(
        "satellite_metadata", (3, 1, "/image", "/meta"), (4, 1, "/empty", "/meta")
    )
    inbox.run(job, *tables, stop_at="waiting_scenes")
    ndvi_means = collect_sorted(
        job.indices().read(), "sat_metadata_id", "indices_ndvi_mean"
    )
    assert ndvi_means == [(1, 0.5), (3, 0.5)]
    assert collect_sorted(job.waiting().read(), "sat_metadata_id", "status") == [
        (2, "missing_image")
    ]
    assert collect_sorted(job.skipped().read(), "sat_metadata_id", "status") == [
        (4, "bad_image")
    ]


def test_task_totals_count_each_task_once(spark, inbox, folder):
    job = TaskTotals(spark, folder)
    operations_df = make_df(spark, "agrotechnical_operations", [])
    inbox.deliver("field_tasks", {"due_date": "2024-12-30", "total_quantity": 1})
    inbox.deliver("field_tasks", {"total_quantity": 9})
    inbox.run(job, "field_tasks", operations_df)
    inbox.deliver("field_tasks", {"due_date": "2025-01-05", "total_quantity": 2})
    inbox.deliver("field_tasks", {"due_date": "2025-01-06"})
    inbox.run(job, "field_tasks", operations_df, stop_at="task_totals")
    assert collect_sorted(
        job.totals().read(), "week_start", "task_count", "total_quantity"
    ) == [
        (date(2024, 12, 30), 2, 3),
        (date(2025, 1, 6), 1, None),
    ]
