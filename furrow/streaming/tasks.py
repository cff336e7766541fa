"""Incrementally update weekly work totals from a stream of field tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.analytics.dimensions import OPERATION_ID_COL, OPERATION_GROUP_ID_COL
from furrow.operators.loads import upsert
from furrow.sources.folder import Folder
from furrow.sources.stored import TimePartitioning, StoredTable
from furrow.streaming.runs import StreamJob


class TaskTotals(StreamJob):
    """Aggregates by week, organization, operation group and unit, with one state row per key."""

    STREAMS = ("field_tasks",)
    STATIC = ("agrotechnical_operations",)
    KEY = {
        "week_start": "date",
        "agro_organization_id": "bigint",
        OPERATION_GROUP_ID_COL: "bigint",
        "measurement_unit_id": "bigint",
    }

    def totals(self) -> StoredTable:
        """Return the table of weekly totals. Weeks start on Monday."""
        metrics_schema = {
            "task_count": "bigint",
            "total_quantity": "decimal(22,3)",
            "last_created_on": "timestamp_ntz",
        }
        return self._table(
            "task_totals",
            self.KEY | metrics_schema,
            TimePartitioning("week_start", "year"),
        )

    def start(self, tasks_df: DataFrame, operations_df: DataFrame) -> StreamingQuery:
        """Upsert the totals updated by each micro-batch. ``operations_df`` is a static table."""
        totals_df = (
            tasks_df.filter(F.col("due_date").isNotNull())
            .withColumn("week_start", F.trunc("due_date", "week"))
            .join(operations_df, OPERATION_ID_COL, "left")
            .groupBy(*self.KEY)
            .agg(
                F.count("*").alias("task_count"),
                F.sum("total_quantity").alias("total_quantity"),
                F.max("created_on").alias("last_created_on"),
            )
        )

        def write_batch(updates_df: DataFrame, _: str) -> None:
            upsert(updates_df, self.totals(), list(self.KEY))

        return self._start(totals_df, write_batch, "update")


def stream_task_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tasks into a new table of weekly totals, and return it."""
    return TaskTotals.rebuilt_from(Folder(spark, data_dir)).totals().read()
