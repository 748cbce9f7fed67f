import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from riskprint.operators.labels import LabellingConfig
from riskprint.session import new_scratch_path, scratch_folder, get_shared_dir
from riskprint.sources import files
from riskprint.sources.completion import run_once
from riskprint.sources.keyed_table import KeyedTable
from riskprint.sources.tables import write_table


def test_scratch_paths_use_checkpoint_dir_and_are_cleaned_up(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")
    with scratch_folder(spark, "passing") as scratch_dir:
        write_table(spark.range(3), scratch_dir)
    assert not files.exists(spark, scratch_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_get_shared_dir_falls_back_to_temp_dir_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]", setCheckpointDir=checkpoint_dirs.append
    )
    context.getCheckpointDir = lambda: checkpoint_dirs[-1] if checkpoint_dirs else None
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_dir(session) == get_shared_dir(session)
        and Path(*checkpoint_dirs).is_dir()
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_table_backs_up_previous_output(spark, tmp_path):
    assert [
        write_table(spark.range(num_rows), str(tmp_path / "table")).count()
        for num_rows in (3, 5)
    ] == [3, 5]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert len(pq.read_table(backup_dir)) == 3


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_table(failing_df, str(tmp_path / "table"))
    assert (
        len(pq.read_table(tmp_path / "table")) == 3
        and not (tmp_path / "_replaced").exists()
    )


def test_interrupted_step_reruns_even_with_previous_config(spark, tmp_path):
    def raise_interrupted():
        raise InterruptedError

    assert not run_once(spark, str(tmp_path), "first", [], dict).reused
    assert run_once(spark, str(tmp_path), "first", [], raise_interrupted).reused
    with pytest.raises(InterruptedError):
        run_once(spark, str(tmp_path), "second", [], raise_interrupted)
    assert not run_once(spark, str(tmp_path), "first", [], dict).reused


@pytest.mark.parametrize("val_cutoff", [date(2026, 3, 1), date(2026, 4, 1)])
def test_cutoffs_must_be_strictly_increasing(val_cutoff):
    with pytest.raises(ValueError, match="rising order"):
        LabellingConfig(date(2026, 3, 1), val_cutoff)


def test_keyed_table_keeps_latest_row_after_compaction_and_reopening(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, batch int", ["id"], max_parts=2
        )

    table, expected = open_table(), {}
    for batch_id, keys in enumerate(
        [
            range(50_000),
            range(5, 9),
            range(7, 12),
            range(40_000, 90_000),
            range(8),
            range(0),
        ]
    ):
        value = batch_id if batch_id != 2 else None
        table.upsert(
            spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
                "batch", lit(value).cast("int")
            )
        )
        expected |= dict.fromkeys(keys, value)
        actual = open_table().read().toArrow().to_pydict()
        assert (
            len(actual["id"]) == len(expected)
            and dict(zip(actual["id"], actual["batch"])) == expected
        )
    assert len(list(tmp_path.glob("0*"))) <= 4


def test_parts_from_previous_runs_are_superseded_but_not_deleted(spark, tmp_path):
    for batch_id in range(5):
        table = KeyedTable(
            spark, str(tmp_path), "id bigint, batch int", ["id"], max_parts=2
        )
        table.upsert(
            spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "batch", lit(batch_id)
            )
        )
    assert len(table.superseded()) == 2 * 6 and all(
        files.exists(spark, path) for path in table.superseded()
    )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    assert table.read().count() == 0
    table.upsert(spark.range(4).withColumn("value", col("id")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(8).withColumn(
                "value",
                when(col("id") < 7, -col("id")).otherwise(raise_error("stopped")),
            )
        )
    assert sorted(table.read().collect()) == [(i, i) for i in range(4)]
