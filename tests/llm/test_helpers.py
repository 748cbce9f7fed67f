import re
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from riskprint.llm.arrays import merge_spans, minimizers, pack_binary, unpack_binary
from riskprint.llm.components import connected_components
from riskprint.llm.texts import map_chunks, split_words
from riskprint.llm.workspace import workspace
from riskprint.sources import files
from tests.llm.corpora import documents


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab é\n\x00", max_size=30) | st.text("a", min_size=40, max_size=70),
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    all_words = [word for text in expected for word in text]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_minimizers_select_leftmost_minimum_per_window():
    hashes = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64) << 32
    assert minimizers(hashes, 11).tolist() == [
        i + hashes[i : i + 11].argmin() for i in range(190)
    ]


def test_spans_are_merged_within_rows_only():
    merged = merge_spans(*np.array([[1, 0, 0, 0, 0], [0, 7, 0, 3, 1], [2, 9, 3, 5, 2]]))
    assert np.stack(merged).tolist() == [[0, 0, 1], [0, 7, 0], [5, 9, 2]]


def test_pack_binary_round_trip():
    values, offsets = unpack_binary(
        pack_binary(np.arange(6.0), np.array([0, 2, 2, 6]))[1:], np.float64
    )
    assert values.tolist() == [2, 3, 4, 5] and offsets.tolist() == [0, 0, 4]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, low) for low in range(100, 140)
    ]
    with workspace(spark, "test") as work:
        actual = dict(
            connected_components(
                work, spark.createDataFrame(edges, "high long, low long")
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )


def test_checkpoint_survives_task_failures_and_is_cleaned_up(spark):
    def fail_first_attempt(rows):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return {"doc_id": rows["doc_id"]}

    with workspace(spark, "test") as work:
        checkpoint_df = work.keep(
            map_chunks(
                documents(spark, enumerate("abcd")), fail_first_attempt, "doc_id long"
            )
        )
        assert sorted(checkpoint_df.collect()) == [(0,), (1,), (2,), (3,)]
    assert not any(files.exists(spark, path) for path in checkpoint_df.inputFiles())


def test_overlapping_workspaces_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = ExitStack()
    second = ExitStack()
    for stack in (first, second):
        stack.enter_context(workspace(spark, "test"))
    first.close()
    assert spark.conf.get(conf_key) == "true"
    second.close()
    assert spark.conf.get(conf_key) == "false"
