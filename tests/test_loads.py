"""Tests for stored tables and load strategies."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.errors import BadDataError
from furrow.functions.times import EPOCH
from furrow.operators.conform import conform_to_schema
from furrow.operators.loads import append_newer, full_refresh, insert_if_absent, upsert
from furrow.session import scratch_tables
from furrow.sources.stored import TimePartitioning, StoredTable
from tests.building import parse_ts, make_df
from tests.comparing import sort_rows, collect_sorted

KEY_TEXT_SCHEMA = {"key": "bigint", "text": "string"}
TIMESTAMPED_SCHEMA = {"key": "bigint", "created_on": "timestamp_ntz"}


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "odd [name] 100%"), KEY_TEXT_SCHEMA)


@pytest.fixture
def monthly(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark,
        str(tmp_path / "monthly"),
        TIMESTAMPED_SCHEMA,
        TimePartitioning("created_on", "month"),
    )


def test_missing_and_cleared_tables_preserve_schema(spark, table):
    assert dict(table.read().dtypes) == KEY_TEXT_SCHEMA and table.latest("key") is None
    table.append(make_df(spark, KEY_TEXT_SCHEMA, [(1, "a")]))
    table.clear()
    assert (
        dict(table.read().dtypes) == KEY_TEXT_SCHEMA
        and collect_sorted(table.read()) == []
    )


def test_columns_are_matched_by_name(spark, table):
    table.append(
        make_df(spark, {"extra": "int", "text": "string", "key": "int"}, [(0, "a", 1)])
    )
    assert collect_sorted(table.read()) == [(1, "a")]
    with pytest.raises(BadDataError, match="text"):
        table.append(make_df(spark, {"key": "bigint"}, [(1,)]))


@pytest.mark.parametrize(
    "found, value, declared",
    [
        ("string", "twelve", "bigint"),
        ("bigint", 40_000, "smallint"),
        ("double", 1.5, "bigint"),
        ("string", "1000", "decimal(5,2)"),
        ("string", "2025-02-30", "date"),
    ],
)
def test_conform_to_schema_raises_on_invalid_cast(spark, found, value, declared):
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(
            make_df(spark, {"value": found}, [(value,)]), {"value": declared}
        ).collect()


def test_conform_to_schema_casts_valid_values_and_nulls(spark):
    df = make_df(spark, {"value": "string"}, [("1.005",), (None,)])
    assert collect_sorted(conform_to_schema(df, {"value": "decimal(5,2)"})) == [
        (None,),
        (Decimal("1.01"),),
    ]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_df(spark, KEY_TEXT_SCHEMA, [(1, "old")]))
    text_col = F.when(F.col("id") == 99, F.raise_error("out of luck")).otherwise("new")
    failing_df = spark.range(0, 100, 1, 4).select(
        F.col("id").alias("key"), text_col.alias("text")
    )
    with pytest.raises(Exception, match="out of luck"):
        write(table, failing_df)
    table.append(make_df(spark, KEY_TEXT_SCHEMA, [(2, "later")]))
    assert collect_sorted(table.read()) == [(1, "old"), (2, "later")]


def test_files_without_a_success_marker_are_not_read(spark, table):
    writer = make_df(spark, KEY_TEXT_SCHEMA, [(1, "half")]).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{table.path}/00000001.append..stopped")
    assert collect_sorted(table.read()) == []
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "00000001.append..stopped"
    ]


def test_labelled_write_is_idempotent(spark, table):
    df = make_df(spark, KEY_TEXT_SCHEMA, [(1, "a")])
    assert [table.append(df, label) for label in ("first", "first", "second")] == [
        1,
        0,
        1,
    ]


def test_compaction_preserves_rows_and_supersedes_earlier_writes(spark, table):
    for key in range(3):
        table.append(make_df(spark, KEY_TEXT_SCHEMA, [(key, "a")]))
    before_df = table.read()
    table.compact()
    assert collect_sorted(table.read()) == collect_sorted(before_df)
    assert len(table.read().inputFiles()) == 1 and len(table.unused_folders()) == 3


def test_unused_folders_excludes_truncating_write_and_unmanaged_folder(spark, monthly):
    df = make_df(spark, TIMESTAMPED_SCHEMA, [(1, "2025-03-01")])
    monthly.append(df)
    df.write.parquet(f"{monthly.path}/my-copy")
    monthly.clear()
    assert monthly.read().isEmpty()
    assert [Path(folder).name[:15] for folder in monthly.unused_folders()] == [
        "00000001.append"
    ]


def test_partitions_are_read_and_overwritten_independently(spark, monthly):
    monthly.append(
        make_df(
            spark,
            TIMESTAMPED_SCHEMA,
            [(1, "2025-03-31 23:59"), (2, "2025-04-01"), (3, None)],
        )
    )
    monthly.append(make_df(spark, TIMESTAMPED_SCHEMA, [(4, "2025-05-05")]))
    assert collect_sorted(monthly.read_since(date(2025, 4, 20)), "key") == [(2,), (4,)]
    assert (
        monthly.latest("created_on") == parse_ts("2025-05-05")
        and monthly.latest("key") == 4
    )

    monthly.replace(
        make_df(spark, TIMESTAMPED_SCHEMA, [(5, "2025-04-02")]),
        ["2025-04-01", "2025-05-01"],
    )
    assert collect_sorted(monthly.read(), "key") == [(1,), (3,), (5,)]
    assert monthly.latest("created_on") == parse_ts("2025-04-02")


def test_insert_if_absent_keeps_batch_duplicates_and_null_keys(spark, table):
    table.append(make_df(spark, KEY_TEXT_SCHEMA, [(1, "z"), (None, "n")]))
    batch_df = make_df(
        spark, KEY_TEXT_SCHEMA, [(1, "a"), (2, "b"), (2, "c"), (None, "n")]
    )
    assert insert_if_absent(batch_df, table, ["key"]) == 3
    assert collect_sorted(table.read()) == [
        (None, "n"),
        (None, "n"),
        (1, "z"),
        (2, "b"),
        (2, "c"),
    ]


_BATCH = st.dictionaries(
    st.none() | st.integers(0, 5), st.none() | st.sampled_from("abc")
)


@settings(max_examples=4, deadline=None, database=None)
@given(batches=st.lists(_BATCH, min_size=2, max_size=3))
def test_upsert_matches_dict_update_semantics(spark, tmp_path_factory, batches):
    table = StoredTable(spark, str(tmp_path_factory.mktemp("upsert")), KEY_TEXT_SCHEMA)
    expected = {}
    for batch in [{1: "z", None: "z"}, *batches]:
        upsert(make_df(spark, KEY_TEXT_SCHEMA, batch.items()), table, ["key"])
        expected |= batch
    assert collect_sorted(table.read()) == sort_rows(expected.items())


def test_upsert_does_not_rewrite_unaffected_partitions(spark, monthly):
    monthly.append(
        make_df(spark, TIMESTAMPED_SCHEMA, [(1, "2025-03-01"), (2, "2025-04-01")])
    )
    march_files = monthly.read(["2025-03-01"]).inputFiles()
    upsert(make_df(spark, TIMESTAMPED_SCHEMA, [(2, "2025-04-09")]), monthly, ["key"])
    assert monthly.read(["2025-03-01"]).inputFiles() == march_files
    assert collect_sorted(monthly.read()) == [
        (1, parse_ts("2025-03-01")),
        (2, parse_ts("2025-04-09")),
    ]


def test_full_refresh_keeps_existing_rows_when_source_is_empty(spark, table):
    source_dfs = [
        make_df(spark, KEY_TEXT_SCHEMA, rows) for rows in ([(1, "z")], [(2, "b")], [])
    ]
    loaded_counts = [full_refresh(source_df, table) for source_df in source_dfs]
    assert loaded_counts == [1, 1, 0] and collect_sorted(table.read()) == [(2, "b")]


def test_incremental_load_appends_only_rows_strictly_after_watermark(spark, monthly):
    assert append_newer(
        make_df(spark, TIMESTAMPED_SCHEMA, [(0, "2025-03-01 10:00")]), monthly
    ) == (EPOCH, 1)
    timestamps = [
        "2025-03-01 09:00",
        "2025-03-01 10:00",
        "2025-03-01 10:00:00.000001",
        None,
    ]
    source_df = make_df(spark, TIMESTAMPED_SCHEMA, enumerate(timestamps, 1))
    assert append_newer(source_df, monthly) == (parse_ts("2025-03-01 10:00"), 1)
    assert append_newer(source_df, monthly).rows == 0
    assert collect_sorted(monthly.read(), "key") == [(0,), (3,)]


def test_incremental_load_fails_when_watermark_is_unreadable(spark, monthly):
    df = make_df(spark, TIMESTAMPED_SCHEMA, [(1, "2025-03-01")])
    monthly.append(df)
    # Deliberately corrupt the file so the watermark cannot be read.
    next(Path(monthly.path).rglob("*.parquet")).write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        append_newer(df, monthly)
    assert len(list(Path(monthly.path).iterdir())) == 1


def test_scratch_tables_are_deleted_on_exit_or_when_superseded(spark):
    def exists(file_uri: str) -> bool:
        return Path(file_uri.removeprefix("file:")).exists()

    with scratch_tables(spark, "steps", latest_only=True) as materialize:
        first_df = materialize(spark.range(1))
        files = [first_df.inputFiles()[0], materialize(first_df).inputFiles()[0]]
        assert list(map(exists, files)) == [False, True]
    assert not any(map(exists, files))
