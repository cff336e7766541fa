"""Download imagery for each field, land it with its metadata, and load it through to staging."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.functions.geometry import bounding_box, parse_rings
from furrow.functions.times import instant
from furrow.operators.joins import anti_join
from furrow.operators.loads import append_newer
from furrow.operators.rasters import Decoder, summarise_images
from furrow.operators.rows import union_all
from furrow.plans.ingest import record_failed_calls, make_landing_id
from furrow.plans.satellite import (
    load_promoted_scene_statistics,
    promote_catalogue,
    promote_files,
)
from furrow.session import materialize, scratch_folder, new_work_path
from furrow.sources import hadoop
from furrow.sources.files import FileTree, ShardedTree, transit_folder
from furrow.sources.folder import Folder
from furrow.sources.imagery import ImageryService, RecordedImageryService
from furrow.sources.tiff import read_bands
from furrow.zones import Zones

FEED_NAME = "scenes"
INTERVAL_DAYS = 7

# Approximate number of scenes per batch when files are only held in landing temporarily.
BATCH_SCENES = 100_000

# Run times whose intervals are covered by the recorded responses.
RECORDED_RUNS = (datetime(2025, 7, 4, 2), datetime(2025, 7, 10, 4, 30))


def plan_scene_requests(
    fields: DataFrame, run_date: date, days: int = INTERVAL_DAYS
) -> DataFrame:
    """Build one request per field for the ``days`` before ``run_date``, with its landing paths.

    ``request`` holds the JSON request body, or null if the field has no valid boundary.
    """
    start = datetime.combine(run_date - timedelta(days), time.min)
    end = datetime.combine(run_date, time.min) - timedelta(seconds=1)
    time_range = {
        "from": F.lit(f"{start.isoformat()}Z"),
        "to": F.lit(f"{end.isoformat()}Z"),
    }
    request = _build_struct(
        input=_build_struct(
            bounds=_build_struct(bbox=F.col("box")),
            data=F.array(
                _build_struct(
                    dataFilter=_build_struct(timeRange=_build_struct(**time_range))
                )
            ),
        ),
        output=_build_struct(bands=F.lit(["B04", "B08"]), format=F.lit("image/tiff")),
    )
    folder = F.concat(F.lit(f"/landing/{run_date}/"), F.col("field_id").cast("string"))
    fields_with_rings = fields.withColumn(
        "rings", parse_rings(F.col("field_polygon_wkt"))
    )
    return fields_with_rings.withColumn("box", bounding_box(F.col("rings"))).select(
        make_landing_id(F.col("field_id"), run_date).alias("sat_metadata_id"),
        "field_id",
        F.concat(folder, F.lit("/bands.tiff")).alias("image_path"),
        F.concat(folder, F.lit("/meta.json")).alias("response_meta_path"),
        F.lit(start.date()).alias("date_from"),
        F.lit(end.date()).alias("date_to"),
        F.when(F.col("box").isNotNull(), F.to_json(request)).alias("request"),
    )


def download_scenes(
    fields: DataFrame,
    imagery: ImageryService,
    zones: Zones,
    files_root: str,
    run_date: date,
    days: int = INTERVAL_DAYS,
    max_attempts: int = 2,
    decoder: Decoder = read_bands,
    journal: str | None = None,
    take_over: Callable[[FileTree], object] | None = None,
    batch_scenes: int = BATCH_SCENES,
) -> int:
    """Land one scene per field under ``files_root`` for `run_satellite`, and return the count.

    Files are written before their catalogue rows, and only images that ``decoder`` can read are
    landed. Requests that still fail after ``max_attempts`` are recorded in ``failed_calls``.
    Rerunning a date only requests fields that have neither a scene for that date nor a saved
    response in the ``journal`` folder.

    If a ``take_over`` callback is given, files land in batches of about ``batch_scenes`` scenes,
    each in a temporary folder that is deleted once the callback has stored its files elsewhere.
    """
    landing = zones.landing["satellite_metadata"]
    existing_scenes = landing.read().unionByName(zones.raw["satellite_metadata"].read())
    existing_scenes = existing_scenes.filter(F.col("created_on") == instant(run_date))
    planned = anti_join(
        plan_scene_requests(fields, run_date, days),
        existing_scenes,
        ["sat_metadata_id"],
    )
    has_failed = F.col("reason").isNotNull()

    def land_scenes(scenes: DataFrame, tree: FileTree) -> int:
        tree.write(_build_scene_files(scenes))
        return landing.append(scenes.withColumn("created_on", instant(run_date)))

    with scratch_folder(zones.spark, "scene-calls") as folder:
        planned = materialize(planned, f"{folder}/requests")
        requests, successful_dfs, scene_count = planned.dropna(subset="request"), [], 0
        for attempt in range(1, max_attempts + 1):
            responses = imagery.render(
                requests, attempt, f"{journal or folder}/{attempt}"
            )
            validated, observation = (
                _validate_responses(responses, attempt, decoder),
                Observation(),
            )
            observed = validated.observe(
                observation, F.count_if(~has_failed).alias("scenes")
            )
            outcomes = materialize(observed, f"{folder}/attempt-{attempt}")
            successful_dfs.append(outcomes.filter(~has_failed))
            scene_count += observation.get["scenes"]
            requests = outcomes.filter(has_failed).select(*planned.columns)

        scenes, skipped = union_all(successful_dfs), planned.filter(
            F.col("request").isNull()
        )
        skipped = skipped.withColumns(
            {"reason": F.lit("bad_boundary"), "attempt": F.lit(0)}
        )
        # Earlier failures were retried, so only record failures from the last attempt.
        final_outcomes = outcomes.unionByName(skipped, allowMissingColumns=True)
        source_cols = {"feed": F.lit(FEED_NAME), "source_id": F.col("field_id")}
        record_failed_calls(final_outcomes.withColumns(source_cols), zones, run_date)
        if not take_over:
            return land_scenes(scenes, FileTree(zones.spark, files_root))

        landed_count = 0
        for batch in _split_into_batches(
            scenes, math.ceil(scene_count / batch_scenes), f"{folder}/batches"
        ):
            with transit_folder(zones.spark, f"{files_root}/{run_date}") as root:
                tree = ShardedTree(zones.spark, root)
                landed_count += land_scenes(batch, tree)
                take_over(tree)
        return landed_count


def run_imagery(
    fields: DataFrame,
    imagery: ImageryService,
    zones: Zones,
    landing_folder: str,
    run_time: datetime,
    decoder: Decoder = read_bands,
    batch_scenes: int = BATCH_SCENES,
) -> int:
    """Download and promote one scene per field, stage its statistics, and return the staged count.

    Each batch of files lands in a new folder under ``landing_folder``, which is deleted after
    promotion to the raw zone, so a run never lists or reads scenes from other dates. To resume an
    interrupted run, call this again. It also promotes the files that run had already landed, but
    their folder must be deleted manually.
    """
    spark, run_date = zones.spark, run_time.date()
    promote = partial(promote_files, zones=zones)
    for leftover_folder in hadoop.glob(spark, landing_folder, f"{run_date}-*"):
        # Interrupted runs from earlier releases left their files in the unsharded layout.
        tree_class = (
            FileTree if hadoop.glob(spark, leftover_folder, "landing") else ShardedTree
        )
        promote(tree_class(spark, leftover_folder))
    download_scenes(
        fields,
        imagery,
        zones,
        landing_folder,
        run_date,
        decoder=decoder,
        journal=zones.journal(run_date, FEED_NAME),
        take_over=promote,
        batch_scenes=batch_scenes,
    )
    promote_catalogue(zones)
    load_promoted_scene_statistics(zones, run_time, decoder)
    table = "vegetation_indices"
    return append_newer(zones.exploration[table], zones.staging[table]).rows


def scene_download(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RECORDED_RUNS[0].date(),
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Land the recorded imagery for one interval, and return each field's request outcome."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)
    root = new_work_path(spark, "scenes")
    imagery = RecordedImageryService(tables["imagery_responses"])
    download_scenes(
        tables["farm_fields"], imagery, zones, root, run_date, decoder=decoder
    )
    landed = (
        zones.landing["satellite_metadata"]
        .read()
        .withColumn("outcome", F.lit("landed"))
    )
    failed = zones.audit["failed_calls"].read()
    failed = failed.select(
        F.col("source_id").alias("field_id"), F.col("reason").alias("outcome")
    )
    return failed.unionByName(landed, allowMissingColumns=True)


def imagery_to_staging(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RECORDED_RUNS,
    decoder: Decoder = read_bands,
) -> DataFrame:
    """Replay each recorded imagery run into new zones, and return the staged statistics."""
    tables = Folder(spark, data_dir)
    zones = Zones.fresh(spark)
    root = new_work_path(spark, "scenes")
    imagery = RecordedImageryService(tables["imagery_responses"])
    for run_time in run_times:
        run_imagery(tables["farm_fields"], imagery, zones, root, run_time, decoder)
    return zones.staging["vegetation_indices"].read().drop("sat_metadata_id")


def _build_struct(**columns: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in columns.items()))


def _validate_responses(
    responses: DataFrame, attempt: int, decoder: Decoder
) -> DataFrame:
    """Add ``attempt`` and a failure ``reason`` (null if valid), keeping the bytes in ``image``."""
    with_image = responses.withColumn("image", F.col("content"))
    reason = (
        F.when(F.col("status").isNull(), "no_reply")
        .when(F.col("status") >= 400, "http_error")
        .when(~F.col("is_image"), "bad_image")
    )
    checked = summarise_images(with_image, lambda red, infrared: (), {}, decoder)
    return checked.withColumns({"reason": reason, "attempt": F.lit(attempt)})


def _split_into_batches(
    scenes: DataFrame, num_batches: int, folder: str
) -> Iterator[DataFrame]:
    """Range-partition scenes by path into even batches in ``folder``, one partition per core."""
    spark = scenes.sparkSession
    if num_batches <= 1:
        yield scenes
        return
    cores = spark.sparkContext.defaultParallelism
    partitioned = scenes.repartitionByRange(num_batches * cores, "image_path")
    batched = partitioned.withColumn("batch", F.floor(F.spark_partition_id() / cores))
    batched.write.partitionBy("batch").parquet(folder)
    for batch_path in hadoop.glob(spark, folder, "batch=*"):
        yield spark.read.schema(scenes.schema).parquet(hadoop.escape(batch_path))


def _build_scene_files(scenes: DataFrame) -> DataFrame:
    """Return two file rows per scene: the image and a JSON sidecar recording its request."""
    sidecar = F.concat(F.lit('{"request":{"payload":'), "request", F.lit("}}")).cast(
        "binary"
    )
    files = F.array(
        _build_struct(path=F.col("image_path"), content=F.col("image")),
        _build_struct(path=F.col("response_meta_path"), content=sidecar),
    )
    return scenes.select(F.inline(files))
