"""Tests for physical plan properties that determine how queries scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from furrow.analytics.weather import daily_weather
from furrow.catalog import QUERIES
from furrow.feeds import WEATHER
from furrow.operators.joins import anti_join, join_lookup
from furrow.operators.loads import read_after_watermark
from furrow.operators.payloads import READING_ORDER
from furrow.plans.extracts import source_task_extract
from furrow.plans.landing import find_unpromoted_payloads
from furrow.quality.records import find_duplicate_tasks
from furrow.session import configure_session
from furrow.streaming.conditions import DailyWeather
from tests.building import parse_ts, make_df
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def strained(spark):
    """Return a session with automatic broadcast joins disabled and a 40 KB skew threshold."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "40k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "40k"
    )
    return session


@pytest.fixture
def skewed(strained):
    """Return a DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return strained.range(0, 150_000, 1, 8).select(
        F.xxhash64("id").alias("id"), key.alias("key")
    )


def get_final_plan(df) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_lookup_against_own_aggregate_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_anti_join_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        anti_join(skewed, skewed.where("key > 9"), ["key"])
    )


def test_duplicate_detection_uses_skew_join(skewed):
    tasks = skewed.toDF("field_task_id", "field_id")
    tasks = tasks.withColumn("created_on", F.lit(date(2025, 3, 1)))
    assert "skew=true" in get_final_plan(find_duplicate_tasks(tasks))


def test_streaming_daily_weather_uses_single_skew_join(skewed):
    readings = skewed.selectExpr(
        "key AS meteo_location_id",
        "timestamp_ntz'2025-03-01 12:00:00' AS meteo_time",
        "date'2025-03-01' AS weather_date",
        *(f"id % 100000 AS {name}" for name in (*READING_ORDER, *WEATHER.measures)),
    )
    plan = get_final_plan(DailyWeather._touched_days(readings, readings))
    assert plan.count("Join") == 1 and "skew=true" in plan


@pytest.mark.parametrize(
    "name",
    [
        "soil_profile",
        "soil_water_balance",
        "weather_spikes",
        "field_area_check",
        "scene_intervals",
    ],
)
def test_non_image_queries_use_no_python_udfs(spark, data, name):
    assert not re.search(
        "Python|InArrow|InPandas", get_physical_plan(QUERIES[name](spark, data))
    )


def test_daily_weather_parses_once_and_partially_aggregates_before_shuffle(spark, data):
    plan = get_physical_plan(daily_weather(spark, data))
    assert (
        plan.count("from_json") == plan.count("parseJson") == 1
        and "partial_max" in plan
    )


@pytest.mark.parametrize(
    "name", ["weather_gaps", "weather_gap_fill", "soil_water_balance"]
)
def test_block_partitioned_series_scans_source_once(spark, data, name):
    assert get_final_plan(QUERIES[name](spark, data)).count("Scan parquet") == 1


@pytest.mark.parametrize("name", ["field_ndvi_series", "scene_vigour_classes"])
def test_files_are_read_once_for_images_and_sidecars(spark, data, name):
    plan = get_physical_plan(QUERIES[name](spark, data))
    assert plan.count("content:binary") == 1 and plan.count("parseJson") == 1


def test_extract_pushes_down_watermark_filter_and_prunes_columns(spark, data):
    plan = get_physical_plan(source_task_extract(spark, data).select("agent_id"))
    assert "GreaterThan(created_on" in plan
    assert "ReadSchema: struct<agent_id:bigint,created_on:timestamp_ntz>" in plan


def test_incremental_loads_prune_older_raw_data(spark, zones):
    raw = zones.raw["meteo_data"]
    raw.append(
        make_df(
            spark, "meteo_data", [(n, 1, "{}", f"2025-03-0{n}") for n in range(1, 6)]
        )
    )
    assert (
        len(read_after_watermark(raw, parse_ts("2025-03-04 12:00")).inputFiles()) == 2
    )
    landed = make_df(spark, "meteo_data", [(5, 1, "{}", "2025-03-05")])
    assert "GreaterThanOrEqual(meteo_landing_id" in get_physical_plan(
        find_unpromoted_payloads(landed, WEATHER, raw)
    )
