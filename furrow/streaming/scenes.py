"""Compute statistics for each scene as soon as its catalogue row and both files have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.joins import anti_join, filter_by_keys
from furrow.operators.scenes import (
    is_scene_ok,
    join_scene_files,
    compute_file_statistics,
    get_scene_paths,
)
from furrow.schemas import FILE_MEASUREMENTS, SCENE_CATALOGUE, SCENE_STATISTICS
from furrow.session import cached, scratch_tables
from furrow.sources.folder import Folder
from furrow.sources.stored import StoredTable
from furrow.streaming.runs import StreamJob
from furrow.zones import AUDIT_SCHEMAS


class SceneStatistics(StreamJob):
    """Joins each catalogue row to its two files, regardless of arrival order or delay.

    File statistics are computed on arrival and only they are buffered for the join. Images are
    never held in state or decoded twice, even when several scenes reference the same file.
    """

    STREAMS = ("satellite_metadata", "scene_files")

    def indices(self) -> StoredTable:
        """Return the table of vegetation index statistics for completed scenes."""
        return self._table("vegetation_indices", SCENE_STATISTICS)

    def measured_files(self) -> StoredTable:
        """Return the table of statistics for all ingested files."""
        return self._table("measured_files", FILE_MEASUREMENTS)

    def waiting(self) -> StoredTable:
        """Return the table of pending scenes, which are still missing a file."""
        return self._table("waiting_scenes", AUDIT_SCHEMAS["waiting_scenes"])

    def waiting_files(self) -> StoredTable:
        """Return the table of statistics for the files already received for pending scenes."""
        return self._table("waiting_files", FILE_MEASUREMENTS)

    def skipped(self) -> StoredTable:
        """Return the table of scenes whose files have arrived but are unreadable."""
        return self._table("skipped_scenes", AUDIT_SCHEMAS["skipped_scenes"])

    def start(self, catalogue_df: DataFrame, files_df: DataFrame) -> StreamingQuery:
        """Process both streams in one query with a single checkpoint."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            # Catalogue rows have no file content and pass through, so the batch is read only once.
            with cached(
                compute_file_statistics(batch_df, ["path", *SCENE_CATALOGUE])
            ) as processed_df:
                is_file = F.col("sat_metadata_id").isNull()
                file_stats_df = processed_df.filter(is_file).select(*FILE_MEASUREMENTS)
                self.measured_files().append(file_stats_df, label)
                self._complete(
                    processed_df.filter(~is_file).select(*SCENE_CATALOGUE),
                    file_stats_df,
                    label,
                )

        return self._start(
            catalogue_df.unionByName(files_df, allowMissingColumns=True), write_batch
        )

    def _complete(
        self, new_scenes_df: DataFrame, file_stats_df: DataFrame, label: str
    ) -> None:
        """Finalize new and pending scenes that have both files, updating the pending tables last.

        The full file history is scanned only when a new scene arrives without its files.
        """
        pending_scenes_df = (
            self.waiting().read().drop("status").unionByName(new_scenes_df)
        )
        available_files_df = self.waiting_files().read().unionByName(file_stats_df)
        with scratch_tables(self.spark, "open-scenes") as materialize:
            missing_paths_df = materialize(
                anti_join(get_scene_paths(new_scenes_df), available_files_df, ["path"])
            )
            if not missing_paths_df.isEmpty():
                historical_files_df = filter_by_keys(
                    self.measured_files().read(), missing_paths_df, stored=True
                )
                available_files_df = available_files_df.unionByName(
                    materialize(historical_files_df)
                )
            scenes_df = materialize(
                join_scene_files(pending_scenes_df, available_files_df)
            )
            is_pending = F.col("status").startswith("missing")
            self.indices().append(scenes_df.filter(is_scene_ok()), label)
            self.skipped().append(scenes_df.filter(~is_scene_ok() & ~is_pending), label)
            self.waiting().replace(scenes_df.filter(is_pending), label=label)
            pending_files_df = available_files_df.join(
                get_scene_paths(scenes_df.filter(is_pending)), "path", "left_semi"
            )
            self.waiting_files().replace(pending_files_df, label=label)


def stream_vegetation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalogue and the files into a new table of index statistics, and return it."""
    return SceneStatistics.rebuilt_from(Folder(spark, data_dir)).indices().read()
