"""Tests for the CLI, from the daily pipeline run through warehouse data quality checks."""

from pathlib import Path

from furrow.catalog import QUERIES
from furrow.cli import main
from furrow.sources.files import FileTree
from furrow.streaming.payloads import HourlyFlattening
from tests.building import make_df, image, make_sidecar, make_temperature_payload
from tests.comparing import collect_sorted


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_directory(spark, data_root, tmp_path):
    output_dir = str(tmp_path / "points")
    main(
        [
            "query",
            "point_parse",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).filter("is_valid").count() > 0


def test_stream_resumes_with_new_files_and_supports_compaction(spark, tmp_path, capsys):
    job_dir = str(tmp_path / "job")
    for batch_id in (1, 2):
        payloads_df = make_df(
            spark,
            "meteo_data",
            [(batch_id, 1, make_temperature_payload("2025-03-01", batch_id))],
        )
        payloads_df.write.mode("append").parquet(str(tmp_path / "meteo_data.parquet"))
        main(["stream", "hourly_weather", "--data", str(tmp_path), "--folder", job_dir])
    main(["tidy-stream", "hourly_weather", "--folder", job_dir])
    assert capsys.readouterr().out.count("/00000001.append.") == 2
    hourly_df = HourlyFlattening(spark, job_dir).hours().read()
    assert (
        collect_sorted(hourly_df, "air_temperature") == [(1,), (2,)]
        and len(hourly_df.inputFiles()) == 1
    )


def test_tidy_lists_superseded_directories_without_deleting_them(
    spark, zones, tmp_path, capsys
):
    agents_table = zones.exploration["agents"]
    for agent_id in (1, 2):
        agents_table.append(make_df(spark, "agents", [(agent_id,)]))
    main(
        ["tidy", "--zones", str(tmp_path / "zones"), "--compact", "exploration/agents"]
    )
    superseded_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert len(superseded_dirs) == 2 and all(path.is_dir() for path in superseded_dirs)
    assert collect_sorted(agents_table.read(), "agent_id") == [(1,), (2,)]


def test_satellite_processes_scenes_without_ids_only_once(spark, zones, tmp_path):
    files_root = str(tmp_path / "files")
    catalogue_path = str(tmp_path / "listed")
    files = [("/landing/bands", image((0.25, 0.75))), ("/landing/meta", make_sidecar())]
    FileTree(spark, files_root).write(make_df(spark, "scene_files", files))
    scenes_df = make_df(spark, "satellite_metadata", [(None, 7, *dict(files))] * 2)
    scenes_df.drop("sat_metadata_id", "created_on").write.parquet(catalogue_path)
    for run_time in ("2025-07-01T06:00", "2025-07-07T06:00"):
        path_args = [
            "--zones",
            str(tmp_path / "zones"),
            "--files",
            files_root,
            "--catalogue",
            catalogue_path,
        ]
        main(["satellite", *path_args, "--time", run_time])
    indices_df = zones.exploration["vegetation_indices"].read()
    assert collect_sorted(indices_df, "field_id", "indices_ndvi_mean") == [(7, 0.5)]


def test_warehouse_builds_from_daily_run_output(spark, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    zone_args = ["--zones", str(tmp_path / "zones")]
    main(
        [
            "daily",
            *zone_args,
            "--date",
            "2025-07-01",
            "--source-folder",
            data_dir,
            "--recorded",
            data_dir,
        ]
    )
    models_dir = str(tmp_path / "models")
    assert (
        main(["warehouse", *zone_args, "--models", models_dir, "--season", "2025"]) == 0
    )
    task_count = (
        spark.read.parquet(f"{data_dir}/field_tasks.parquet")
        .dropna(subset="created_on")
        .count()
    )
    assert (
        f"passed   fact_task.key_is_unique: 0 of {task_count} rows"
        in capsys.readouterr().out
    )
