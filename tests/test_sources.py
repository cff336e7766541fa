"""Tests for folder sources, delimited text, file trees and the HTTP transport."""

import io
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest

from furrow.errors import BadDataError
from furrow.plans.extracts import source_task_extract
from furrow.schemas import TASKS, drop_columns
from furrow.session import run_concurrently, scratch_folder, new_work_path
from furrow.sources.delimited import read_delimited, write_delimited
from furrow.sources.files import FileTree
from furrow.sources.http import send
from tests.building import make_arrow_table, make_df
from tests.comparing import sort_rows, collect_sorted


def test_transport_returns_error_statuses_and_omits_headers_on_redirect():
    # The URL, key and responses are dummy values; no network request is made.
    url = "https://sky.example/point"
    headers = {"Authorization": "made-up-key"}
    ok_response = addinfourl(io.BytesIO(b"{}"), {}, url, 200)
    rate_limit_error = HTTPError(
        url, 429, "Too Many Requests", {}, io.BytesIO(b"later")
    )
    with patch(
        "urllib.request.urlopen", side_effect=[ok_response, rate_limit_error]
    ) as urlopen:
        assert send(url, headers, None, 5.0) == (200, b"{}")
        assert send(url, headers, b"body", 5.0) == (429, b"later")
    get, post = (call.args[0] for call in urlopen.call_args_list)
    assert (get.get_method(), post.get_method(), post.data) == ("GET", "POST", b"body")
    assert get.unredirected_hdrs == headers and urlopen.call_args.kwargs == {
        "timeout": 5.0
    }


def test_folder_extract_raises_on_missing_column(spark, tmp_path):
    incomplete = make_arrow_table(drop_columns(TASKS, "crop_id"), [])
    pq.write_table(incomplete, tmp_path / "field_tasks.parquet")
    with pytest.raises(BadDataError, match="crop_id"):
        source_task_extract(spark, str(tmp_path))


def test_delimited_text_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", "  padded\t", '"', '""', 'a,"b"', "a\r\nb"]
    texts += ["\\", "\\N", "\\x0a", "\\\n"]
    texts += ["#comment", "text", "NULL", "\0", "\ufeffŽito 🌾\u2028", "x" * 300_000]
    schema = {"text": "string", "n": "bigint", "area": "decimal(11,2)"}
    rows = [
        (text, n, Decimal("0.10") if n % 2 else None) for n, text in enumerate(texts)
    ]
    write_delimited(make_df(spark, schema, rows), str(tmp_path / "export"))
    reversed_schema = dict(reversed(schema.items()))
    result = read_delimited(spark, str(tmp_path / "export"), reversed_schema)
    assert collect_sorted(result) == sort_rows(row[::-1] for row in rows)


def test_read_delimited_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "fields.csv").write_text("area,n\nlarge,1\n")
    with pytest.raises(Exception, match="area does not fit"):
        read_delimited(
            spark, str(tmp_path), {"n": "bigint", "area": "decimal(11,2)"}
        ).collect()


def test_file_tree_round_trip_preserves_special_paths(spark, tmp_path):
    paths = [
        "/top",
        "/a/_lock",
        "/a/.hidden",
        "/ručni unos/b [1].gz",
        "/1/2/3/4/5/6/7/8/deep",
    ]
    files = [(path, path.encode()) for path in paths] + [("/a/empty", b"")]
    tree = FileTree(spark, str(tmp_path / "tree"))
    assert collect_sorted(tree.listing()) == []
    assert tree.write(make_df(spark, "scene_files", files)) == len(files)
    assert collect_sorted(tree.read(tree.listing()), "path", "content") == sort_rows(
        files
    )

    subtree = FileTree(spark, "/", branch=f"{tree.root}/1/")
    assert collect_sorted(subtree.read(subtree.listing()), "path") == [
        (tree.root + paths[-1],)
    ]


def test_file_tree_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="below the root"):
        FileTree(spark, str(tmp_path / "tree")).write(
            make_df(spark, "scene_files", [("/../x", b"")])
        )
    assert not (tmp_path / "x").exists()


def test_work_paths_are_unique_and_scratch_folders_are_removed(spark):
    assert new_work_path(spark, "trial") != new_work_path(spark, "trial")
    with scratch_folder(spark, "trial") as folder:
        scratch_dir = Path(folder.removeprefix("file:"))
        assert scratch_dir.is_dir()
    assert not scratch_dir.exists() and scratch_dir.parent.is_dir()


def test_work_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(cluster_session, "trial")
    cluster_session.conf.get.return_value = "hdfs://lake/shared/"
    assert new_work_path(cluster_session, "trial").startswith(
        "hdfs://lake/shared/trial-"
    )


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: finished.append(1 / n), range(20))
    assert len(finished) == 19
