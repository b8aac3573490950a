"""Tests for atomic multi-table commits and shared scratch storage."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyard.errors import MalformedValueError
from tallyard.operators.components import connected_components
from tallyard.storage import warehouse
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    get_shared_folder,
)
from tallyard.storage.warehouse import Layer
from tests.support import rows


def test_draft_is_not_visible_until_committed(spark, tmp_path):
    with Layer(spark, tmp_path).draft({"step": 1}) as draft:
        draft.replace_all({"a": spark.range(2), "b": spark.range(0)})
        assert Layer(spark, tmp_path).tables == {}
    reopened = Layer(spark, tmp_path)
    assert (reopened.read("a").count(), reopened.row_count("a"), reopened.notes) == (
        2,
        2,
        {"step": 1},
    )
    assert (reopened.read("b").count(), reopened.read("b").dtypes) == (
        0,
        [("id", "bigint")],
    )


def test_failed_write_aborts_entire_commit(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    layer.store("a", spark.range(1))
    failing_df = spark.range(1).withColumn(
        "id", MalformedValueError.as_column("bad %s", "id").cast("bigint")
    )
    with pytest.raises(MalformedValueError, match="bad 0"), layer.draft(
        {"step": 2}
    ) as draft:
        draft.replace_all({"a": spark.range(5), "b": failing_df})
    reopened = Layer(spark, tmp_path)
    assert (list(reopened.tables), reopened.read("a").count(), reopened.notes) == (
        ["a"],
        1,
        {},
    )


def test_replaced_data_stays_readable_and_is_listed_as_unused(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    old_df = layer.store("a", spark.range(1))
    (old_folder,) = layer.tables["a"].folders
    assert layer.store("a", old_df.union(old_df)).count() == 2
    assert old_df.count() == 1
    assert layer.unused_folders() == [f"{tmp_path}/{old_folder}"]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_FOLDERS", 3)
    layer = Layer(spark, tmp_path)
    for n in range(6):
        with layer.draft() as draft:
            draft.append("a", spark.range(n, n + 1))
    assert len(layer.tables["a"].folders) <= 3
    assert sorted(rows(layer.read("a"))) == [(n,) for n in range(6)]


def test_registered_tables_can_be_queried_in_sql(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    with layer.draft() as draft:
        draft.replace_all({"grown": spark.range(2), "bare": spark.range(0)})
        draft.append("grown", spark.range(3))
    layer.register("registered")
    assert [
        spark.sql(f"SELECT id FROM registered.{name}").count()
        for name in ("grown", "bare")
    ] == [5, 0]


def test_sql_name_resolves_to_last_registered_layer(spark, tmp_path):
    def store_and_count_registered_rows(folder, row_count):
        Layer(spark, tmp_path / folder).store("a", spark.range(row_count))
        return spark.table("following.a").count()

    Layer(spark, tmp_path / "old one").register("following")
    assert [
        store_and_count_registered_rows("old one", row_count) for row_count in (1, 2)
    ] == [1, 2]
    Layer(spark, tmp_path / "new one").register("following")
    assert [
        store_and_count_registered_rows("new one", 3),
        store_and_count_registered_rows("old one", 4),
    ] == [3, 3]


def test_free_replaced_deletes_only_replaced_folders_written_by_layer(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    partitioned_table = layer.write_parts(
        "parted", spark.range(4).selectExpr("id", "id % 2 AS half"), "half", [0, 1]
    )
    layer.commit(
        {
            "parted": partitioned_table,
            "kept": layer.write("kept", spark.range(1)),
            "a": layer.write("a", spark.range(1)),
        }
    )
    replaced_folders = [
        f"{tmp_path}/{folder}"
        for folder in (
            *layer.tables["a"].folders,
            *partitioned_table.parts([0]).folders,
        )
    ]
    Layer(spark, tmp_path).commit(
        {"parted": partitioned_table.parts([1]), "a": layer.write("a", spark.range(3))}
    )
    (tmp_path / "a" / "by hand").mkdir()
    (folder_with_extra_file,) = layer.write("kept", spark.range(9)).folders
    (tmp_path / folder_with_extra_file / "note.txt").touch()

    assert (layer.free_replaced(), layer.free_replaced()) == (replaced_folders, [])
    assert layer.unused_folders() == [
        f"{tmp_path}/a/by hand",
        f"{tmp_path}/{folder_with_extra_file}",
    ]
    assert [
        Layer(spark, tmp_path).read(name).count() for name in ("kept", "parted", "a")
    ] == [1, 2, 3]


def test_release_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    intermediate_df = materialize(spark.range(1))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (input_df, intermediate_df)
    ]
    release(input_df, intermediate_df)
    assert [file.exists() for file in files] == [True, False]


def test_connected_components_retains_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))
    assert (
        connected_components(
            spark.range(20).selectExpr("id", "id + 1 AS next"), "id", "next"
        ).count()
        == 21
    )
    assert len(set(checkpoint_dir.glob("*/step-*")) - existing_checkpoints) == 1


def test_stale_commit_schema_mismatch_and_missing_table_raise(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    stale_layer = Layer(spark, tmp_path)
    layer.store("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_layer.commit({}, {"step": 1})
    with pytest.raises(ValueError, match="cannot append"), layer.draft() as draft:
        draft.append("a", spark.range(1).toDF("other"))
    with pytest.raises(LookupError):
        layer.read("b")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)


def test_actions_run_concurrently(spark):
    barrier = threading.Barrier(3, timeout=30)
    assert sorted(
        run_concurrently(spark, dict.fromkeys("abc", barrier.wait)).values()
    ) == [0, 1, 2]
