"""Tests for model holdout accuracy, data leakage, reproducibility and insufficient data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.analytics.soil import topsoil_summary
from furrow.models.crops import crop_classifier, predict_leave_one_out
from furrow.models.linear import LinearModel
from furrow.models.soil_temperature import soil_temperature_model
from furrow.models.soil_zones import ZoneModel, cluster_topsoil, soil_zones
from furrow.models.yields import (
    PRIOR_HARVESTS,
    YieldModel,
    get_harvest_yields,
    yield_model,
)
from furrow.schemas import SOIL_MEASURES
from furrow.sources.folder import Folder
from tests.building import (
    make_df,
    hour,
    make_hourly_payload,
    make_temperature_payload,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_sorted

TOPSOIL_SCHEMA = {"field_id": "bigint"} | dict.fromkeys(SOIL_MEASURES, "double")
CURVES_SCHEMA = {
    "field_id": "bigint",
    "scene_count": "bigint",
    "crop_id": "bigint",
    "curve": "array<struct<week bigint, value bigint>>",
}


def test_linear_model_handles_missing_and_constant_features(spark, tmp_path):
    schema = dict.fromkeys(["x", "constant", "missing", "y"], "double")
    train_df = make_df(
        spark, schema, [(float(x), 1.0, None, 2.0 * x + 1) for x in range(11)]
    )
    model = LinearModel.fit(train_df, ["x", "constant", "missing"], "y", penalty=1e-9)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model
    predictions_df = make_df(spark, schema, [(20.0,), (None,)]).select(
        model.prediction()
    )
    assert_rows_equal(collect_sorted(predictions_df), [(11.0,), (41.0,)])


@pytest.mark.parametrize(
    "rows, expected", [([], 0), ([(1.0, 5.0)], 5), ([(1.0, 4.0), (1.0, 6.0)], 5)]
)
def test_linear_model_predicts_mean_without_informative_features(spark, rows, expected):
    model = LinearModel.fit(
        make_df(spark, {"x": "double", "y": "double"}, rows), ["x"], "y", 0.01
    )
    assert (
        make_df(spark, {"x": "double"}, [(3.0,)]).select(model.prediction()).first()[0]
        == expected
    )


def test_soil_zone_clusters_are_compact_and_reproducible(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    model_dir = str(tmp_path / "model")
    topsoil_df = topsoil_summary(spark, data_dir).drop("depth_count").dropna()
    result = np.array(collect_sorted(soil_zones(spark, data_dir, model_dir)))
    fields = np.array(collect_sorted(topsoil_df))
    features = (fields - fields.mean(0))[:, 1:] / fields.std(0)[1:]
    zones = result[:, 1].astype(int)
    centroids = np.array([features[zones == zone].mean(0) for zone in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    np.testing.assert_array_equal(result[:, 0], fields[:, 0])
    np.testing.assert_array_equal(zones, distances.argmin(1))
    np.testing.assert_allclose(result[:, 2], distances.min(1))
    assert (result[:, 2] ** 2).sum() < 0.35 * (features**2).sum()
    np.testing.assert_array_equal(
        collect_sorted(soil_zones(spark, data_dir).drop("distance")), result[:, :2]
    )
    assigned_df = topsoil_df.select("field_id", ZoneModel.load(spark, model_dir).zone())
    np.testing.assert_array_equal(collect_sorted(assigned_df), result[:, :2])


@pytest.mark.parametrize(
    "profiles", [[], [1] * 3, [1, 1, 2], [0] * 50 + [1e-3, 2e-3, 3e-3, 900]]
)
def test_few_distinct_profiles_each_get_their_own_zone(spark, profiles):
    rows = [(n, float(value), *[0.1] * 7) for n, value in enumerate(profiles)] + [
        (99, 1.0)
    ]
    _, assigned_df = cluster_topsoil(make_df(spark, TOPSOIL_SCHEMA, rows))
    result = collect_sorted(assigned_df)
    assert len(result) == len(profiles)
    assert {zone for _, zone, _ in result} == set(range(len(set(profiles))))
    assert all(distance < 1e-9 for _, _, distance in result)


def test_soil_temperature_model_beats_air_temperature_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = collect_sorted(soil_temperature_model(spark, data_dir))
    air_temp, soil_temp, predicted = np.array([row[2:] for row in result], float).T
    assert np.isfinite(predicted).all() and np.isnan(soil_temp).any()
    assert np.nanmean(abs(predicted - soil_temp)) < 0.75 * np.nanmean(
        abs(air_temp - soil_temp)
    )
    assert collect_sorted(soil_temperature_model(spark, data_dir)) == result


def test_soil_temperature_model_does_not_leak_future_readings(spark, tmp_path):
    def get_first_prediction(
        name: str, future_soil_temp: int, future_air_temp: int
    ) -> float:
        weather_payload = make_temperature_payload(
            "2025-05-31 21:00", 10, 12, 11, 15, future_air_temp
        )
        soil_temps = {
            "2025-05-31T21:00": 11,
            "2025-05-31T22:00": 12,
            "2025-06-01T00:00": future_soil_temp,
        }
        climate_payload = make_hourly_payload(
            *(hour(time, soilTemperature=v) for time, v in soil_temps.items())
        )
        data_dir = write_tables(
            tmp_path / name,
            meteo_data=[(1, 1, weather_payload, "2025-06-02")],
            agro_meteo_data=[(1, 1, climate_payload, "2025-06-02")],
        )
        return collect_sorted(soil_temperature_model(spark, data_dir))[0][-1]

    assert get_first_prediction("mild", 14, 16) == get_first_prediction("other", 9, 30)


def test_soil_temperature_model_fits_snow_covered_soil_despite_cold_air(
    spark, tmp_path
):
    weather_payload = make_temperature_payload(
        "2025-05-31", *(-15 + n % 3 for n in range(27))
    )
    soil_readings = [
        hour(f"2025-05-31T{n:02}:00", soilTemperature=60 * (n == 12)) for n in range(24)
    ]
    data_dir = write_tables(
        tmp_path,
        meteo_data=[(1, 1, weather_payload, "2025-06-02")],
        agro_meteo_data=[(1, 1, make_hourly_payload(*soil_readings), "2025-06-02")],
    )
    predicted = [
        row[-1] for row in collect_sorted(soil_temperature_model(spark, data_dir))
    ]
    assert predicted == pytest.approx([0] * 3, abs=1)


def test_crop_classifier_beats_majority_class_baseline(spark, data_root):
    result = np.array(collect_sorted(crop_classifier(spark, str(data_root / "sf0.1"))))
    _, scene_counts, actual, predicted = result.T
    assert len(result) >= 200 and scene_counts.min() >= 8
    assert (predicted == actual).mean() > np.bincount(actual).max() / len(result) + 0.3


def test_leave_one_out_prediction_excludes_own_label(spark):
    def predict_crops(*crop_ids: int) -> list:
        curve_values = [2000, 2100, 7000, 7100]
        rows = [
            (n, 8, crop_id, [(10, curve_values[n]), (n, 5000)])
            for n, crop_id in enumerate(crop_ids)
        ]
        return [
            row[-1]
            for row in collect_sorted(
                predict_leave_one_out(make_df(spark, CURVES_SCHEMA, rows))
            )
        ]

    assert [predict_crops(own_label, 1, 2, 2)[0] for own_label in (1, 2, 3)] == [
        1,
        1,
        1,
    ]
    assert predict_crops(1, 2) == [2, 1] and predict_crops(1) == [None]


def test_yield_model_beats_crop_median_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    model_dir = str(tmp_path / "model")
    result = collect_sorted(yield_model(spark, data_dir, model_folder=model_dir))
    harvests_df = get_harvest_yields(
        Folder(spark, data_dir), topsoil_summary(spark, data_dir)
    )
    train_medians_df = (
        harvests_df.filter("season <= 2023")
        .groupBy("crop_id")
        .agg(F.median("quantity_ha"))
    )
    medians = dict(collect_sorted(train_medians_df))
    scored_rows = [(*row[2:], medians[row[1]]) for row in result if row[1] in medians]
    actual, predicted, baseline = np.array(scored_rows, float).T
    assert len(scored_rows) >= 2000
    assert np.median(abs(predicted / actual - 1)) < 0.9 * np.median(
        abs(baseline / actual - 1)
    )

    reloaded_predictions_df = YieldModel.load(spark, model_dir).predict(
        harvests_df.filter("season > 2023")
    )
    assert (
        collect_sorted(
            reloaded_predictions_df,
            "field_task_id",
            "crop_id",
            "quantity_ha",
            "predicted",
        )
        == result
    )
    assert collect_sorted(yield_model(spark, data_dir)) == result


@pytest.mark.parametrize("yields, expected", [([], 1), ([5, 5, 5, 5000, 0.005], 5)])
def test_yield_model_ignores_outliers_and_handles_unseen_crops(
    spark, tmp_path, yields, expected
):
    schema = {"crop_id": "bigint", "quantity_ha": "decimal(12,3)"}
    schema |= dict.fromkeys(PRIOR_HARVESTS, "bigint") | TOPSOIL_SCHEMA
    model = YieldModel.train(
        make_df(spark, schema, [(1, value) for value in yields]), str(tmp_path)
    )
    predicted = collect_sorted(
        model.predict(make_df(spark, schema, [(1,), (2,)])), "predicted"
    )
    assert predicted == [(pytest.approx(expected),)] * 2
