"""Tests for warehouse commits, upserts and scratch directories."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise import storage
from shelfwise.session import session_settings
from shelfwise.sources.warehouse import MERGED_FOLDERS, Warehouse
from tests.compare import assert_same_rows


def test_failed_commit_rolls_back_all_writes(spark, tmp_path):
    with Warehouse(spark, str(tmp_path)).commit() as warehouse:
        warehouse.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), warehouse.commit():
        warehouse.replace("numbers", spark.range(5))
        warehouse.replace("others", spark.range(5))
        raise InterruptedError
    for reader in (warehouse, Warehouse(spark, str(tmp_path))):
        assert reader.read("numbers").count() == 2 and "others" not in reader


def test_conflicting_commit_from_stale_writer_fails(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    with first_writer.commit():
        first_writer.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.commit():
        second_writer.replace("numbers", spark.range(2))
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 1


def test_write_outside_commit_raises(spark, tmp_path):
    with pytest.raises(RuntimeError):
        Warehouse(spark, str(tmp_path)).replace("numbers", spark.range(1))


def test_repeated_upserts_keep_folder_count_bounded_and_match_null_keys(
    spark, tmp_path
):
    expected = {}
    for batch_id in range(2 * MERGED_FOLDERS + 3):
        keys = [None, batch_id, batch_id + 1]
        df = (
            storage.create_small_dataframe(spark, {"key": keys}, "key int")
            .withColumn("batch", F.lit(batch_id))
            .coalesce(1)
        )
        with Warehouse(spark, str(tmp_path)).commit(batch_id) as warehouse:
            warehouse.upsert("latest", df, ["key"])
        expected.update(dict.fromkeys(keys, batch_id))

    reopened = Warehouse(spark, str(tmp_path))
    assert reopened.last_batch_id == batch_id and len(reopened.live_folders()) == 5
    assert_same_rows(reopened.read("latest"), expected.items())
    keys = storage.create_small_dataframe(
        spark, {"key": [None, 0, 4, 4, 99]}, "key int"
    )
    for threshold in ("10m", "-1"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert_same_rows(
                reopened.read_matching("latest", keys),
                [(key, expected[key]) for key in (None, 0, 4)],
            )
    reopened.compact("latest")
    assert_same_rows(spark.read.parquet(reopened.folder("latest")), expected.items())


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_dirs(spark):
    unscoped_dir = storage.scratch_dir(spark, "outside")
    with storage.scratch_scope(spark):
        scoped_dir = storage.scratch_dir(spark, "inside")
        assert os.path.dirname(scoped_dir) == spark.conf.get(
            "spark.checkpoint.dir"
        ) and os.path.isdir(scoped_dir)
    assert os.path.isdir(unscoped_dir) and not os.path.exists(scoped_dir)


def test_upsert_with_different_key_columns_preserves_earlier_upserts(spark, tmp_path):
    def create_counts_df(*rows):
        return spark.createDataFrame(rows, "book int, term int, uses int")

    with Warehouse(spark, str(tmp_path)).commit() as warehouse:
        warehouse.replace("counts", create_counts_df((1, 1, 1), (1, 2, 1), (2, 1, 1)))
        warehouse.upsert("counts", create_counts_df((1, 1, 5)), ["book", "term"])
        warehouse.upsert("counts", create_counts_df((2, 3, 1)), ["book"], unique=False)
    assert_same_rows(warehouse.read("counts"), [(1, 1, 5), (1, 2, 1), (2, 3, 1)])
