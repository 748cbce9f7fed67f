import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskprint.session import build_session
from riskprint.sources.tables import TABLE_SCHEMAS

MODEL_TABLES = ("saved_vocab", "model_weights")
NON_NULLABLE_COLUMNS = {
    "model_name",
    "score_id",
    "scored_at",
    "run_name",
    "epoch_no",
    "pos",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's slower optimising (C2) compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a zone far from UTC with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def copy_with_transform(source_dir, target_dir, transform):
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else transform(table),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory):
    """The small dataset with many nulls, duplicate rows, and one skewed application key holding a third of all rows."""
    rng = np.random.default_rng(7)
    labels = pq.read_table(f"{small_dir}/loan_labels.parquet").drop_null()
    hot_key = labels.filter(pc.equal(labels["dpd5_ever"], 1))["order_id"][0]

    def corrupt_table(table):
        if "score_id" in table.column_names:
            # Rows sharing a score_id must stay exact duplicates, so deduplicate before corrupting them.
            table = table.take(np.unique(table["score_id"], return_index=True)[1])
        columns = {}
        for name in table.column_names:
            column = table[name]
            if name in ("apply_no", "order_id"):
                column = pc.if_else(
                    rng.random(len(table)) < (0.33 if name == "apply_no" else 0.01),
                    hot_key,
                    column,
                )
            null_mask = rng.random(len(table)) < (
                0 if name in NON_NULLABLE_COLUMNS else 0.06
            )
            columns[name] = column.take(pa.array(np.arange(len(table)), mask=null_mask))
        duplicate_indices = rng.integers(len(table), size=len(table) // 5)
        return pa.table(columns).take(
            rng.permutation(np.concatenate([np.arange(len(table)), duplicate_indices]))
        )

    return copy_with_transform(
        small_dir, tmp_path_factory.mktemp("messy"), corrupt_table
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """A dataset in which every table is empty except the saved vocabulary and model weights."""
    return copy_with_transform(
        small_dir, tmp_path_factory.mktemp("empty"), lambda table: table.slice(0, 0)
    )
