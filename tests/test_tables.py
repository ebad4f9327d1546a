"""Tests for stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallydesk.sources import tables
from tallydesk.sources.files import SharedPath
from tallydesk.sources.raw import read_source
from tallydesk.sources.scratch import materialize, materialized, get_shared_folder
from tallydesk.sources.tables import StoredTable
from tests.results import collect_rows


def make_letter_number_df(spark, *pairs: tuple[str, int]):
    values = ", ".join(map(str, pairs))
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(letter, number)")


def test_replace_preserves_snapshot_for_existing_readers(spark, target):
    table = StoredTable(spark, target)
    snapshot_df = table.replace(spark.range(2))
    assert collect_rows(table.replace(spark.range(5, 6))) == [(5,)]
    assert collect_rows(snapshot_df) == [(0,), (1,)]


def test_failed_write_is_not_visible_to_readers(spark, target):
    table = StoredTable(spark, target)
    table.replace(spark.range(1), run="first")
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).where("id < 99 OR raise_error('stopped') IS NULL"),
            run="second",
        )
    assert collect_rows(table.read()) == [(0,)]
    assert table.version().note == {"run": "first"}


def test_update_drops_overwrites_and_appends_partitions_in_one_commit(spark, target):
    table = StoredTable(spark, target, partition_by="letter")
    table.update(make_letter_number_df(spark, ("a", 1), ("b", 1), ("c", 1), ("d", 1)))
    table.update(make_letter_number_df(spark, ("b", 2), ("c", 2)), replacing=["a", "b"])
    assert collect_rows(table.read()) == [("b", 2), ("c", 1), ("c", 2), ("d", 1)]
    assert collect_rows(table.read(["a", "d"])) == [("d", 1)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "letter=a",
        "letter=b",
    ]


def test_small_appends_are_compacted_only_with_similar_sized_folders(
    spark, target, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    table = StoredTable(spark, target)
    rows_written = []
    for i in range(9):
        table.update(spark.range(i, i + 1, numPartitions=1))
        rows_written.append(
            pq.read_table(f"{target}/{table.version().folders[''][-1]}").num_rows
        )
    assert rows_written == [1, 1, 2, 1, 4, 1, 2, 1, 8]
    assert collect_rows(table.read()) == [(i,) for i in range(9)]
    first_folder, _ = table.version().folders[""]
    assert first_folder.startswith("write=1-")
    assert not any(
        folder in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


@pytest.mark.parametrize("as_view", [False, True])
def test_catalog_entry_tracks_writes_and_its_folder_is_not_superseded(
    spark, tmp_path, monkeypatch, as_view
):
    table = StoredTable(spark, str(tmp_path / "token's folder"))
    name = f"default.following_{as_view}"
    table.replace(spark.range(1))
    table.name_in_sql(name, as_view=as_view)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_show", Mock(side_effect=InterruptedError))
        table.replace(spark.range(2))
    assert (spark.table(name).count(), table.superseded()) == (1, [])
    table.replace(spark.range(3).selectExpr("id", "'new' AS added"))
    assert (collect_rows(spark.table(name), "added"), len(table.superseded())) == (
        [("new",)] * 3,
        2,
    )


def test_empty_table_preserves_schema(spark, target):
    empty_df = make_letter_number_df(spark, ("a", 1)).limit(0)
    stored_df = StoredTable(spark, target, partition_by="letter").replace(empty_df)
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_missing_tables_are_reported_by_name(spark, target):
    with pytest.raises(FileNotFoundError, match=target):
        StoredTable(spark, target).read()
    with pytest.raises(FileNotFoundError, match="raw_threads"):
        read_source(spark, target, "raw_threads")


def test_version_file_is_never_overwritten(spark, target):
    path = SharedPath(spark, f"{target}/1.json")
    path.create_json({"writer": 1})
    with pytest.raises(FileExistsError):
        path.create_json({"writer": 2})
    assert path.read_json() == {"writer": 1}


def test_ignores_uncommitted_version_file_from_failed_writer(spark, target):
    table = StoredTable(spark, target)
    Path(target, "_versions").mkdir(parents=True)
    Path(target, "_versions", "0000000002.json.ffff.draft").write_text("{")
    assert table.version().number == 0
    assert collect_rows(table.replace(spark.range(1))) == [(0,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_cleans_up_only_its_own_files_on_exit(spark):
    before = set(Path(get_shared_folder(spark)).iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert set(Path(get_shared_folder(spark)).iterdir()) == before


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
