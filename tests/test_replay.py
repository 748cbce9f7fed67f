import random
from datetime import datetime

import pytest

from riskprint.operators.as_of import as_of_join
from riskprint.plans.replay import replay_calls
from riskprint.plans.scoring import CLASSIFIER_PARTS
from riskprint.queries.inference import replay_live_scores
from riskprint.sources.models import load_saved_model
from riskprint.sources.tables import TABLE_SCHEMAS, UPLOAD_SCHEMA, schema_of
from riskprint.sources.vocabularies import load_saved_vocabulary
from riskprint.tokens import FIRST_APP_TOKEN, UNK
from tests.helpers import (
    ReferenceModel,
    assert_same_rows,
    reference_app_names,
    collect_records,
    run_duckdb_query,
    read_table_records,
    read_upload_records,
)

CALLS_SQL = "SELECT DISTINCT * REPLACE (CASE WHEN isfinite(probs) THEN probs END AS probs) FROM score_log"


def reference_replay(calls, uploads, data_dir):
    model = ReferenceModel(data_dir)
    vocabulary = read_table_records(data_dir, "saved_vocab")
    token_by_app = {
        row["app"]: row["token"]
        for row in vocabulary
        if row["token"] >= FIRST_APP_TOKEN
    }
    for score_id, apply_no, model_name, scored_at, live_score in calls:
        candidates = [
            (ts, payload is not None, payload)
            for key, payload, ts in uploads
            if key == apply_no and None not in (key, ts)
        ]
        prior_uploads = [upload for upload in candidates if upload[0] <= scored_at]
        age_seconds = replay_score = change = None
        if prior_uploads:
            uploaded_at, _, payload = max(prior_uploads)
            age_seconds = int((scored_at - uploaded_at).total_seconds())
            replay_score = model.default_probability(
                [
                    token_by_app.get(name, UNK)
                    for name in reference_app_names(payload) or []
                ]
            )
        if replay_score is not None and live_score is not None:
            change = (
                "same"
                if (replay_score > 0.5) == (live_score > 0.5)
                else "flagged" if replay_score > 0.5 else "cleared"
            )
        columns = (
            "score_id",
            "apply_no",
            "model_name",
            "live_probs",
            "age_seconds",
            "replay_probs",
            "change",
        )
        yield dict(
            zip(
                columns,
                (
                    score_id,
                    apply_no,
                    model_name,
                    live_score,
                    age_seconds,
                    replay_score,
                    change,
                ),
            )
        )


def test_as_of_join_matches_latest_prior_row_per_key(spark):
    rng = random.Random(0)

    def generate_rows(count, keys):
        return [
            (rng.choice(keys), rng.choice([None, *range(40)]), row_id)
            for row_id in range(count)
        ]

    # Skewed keys: 0 spans several range partitions with one early right row; 1 has many right rows per timestamp.
    left = generate_rows(3_000, [None, *[0, 1] * 20, *range(30)])
    right = [*generate_rows(400, [None, *[1] * 20, *range(2, 20)]), (0, 3, -1)]
    dfs = spark.createDataFrame(left, "k int, t int, a int"), spark.createDataFrame(
        right * 2, "k int, u int, b int"
    )

    def find_latest_match(key, left_ts):
        candidates = [
            (ts, b)
            for right_key, ts, b in right
            if right_key == key and None not in (key, left_ts, ts) and ts <= left_ts
        ]
        return max(candidates, default=(None, None))

    actual = sorted(as_of_join(*dfs, "k", "t", "u").collect(), key=lambda row: row.a)
    assert actual == [(*row, *find_latest_match(*row[:2])) for row in left]
    with pytest.raises(ValueError, match="column a"):
        as_of_join(dfs[0], dfs[1].withColumnRenamed("b", "a"), "k", "t", "u")


def test_replay_matches_reference_implementation(spark, messy_dir):
    calls = [tuple(call.values()) for call in run_duckdb_query(CALLS_SQL, messy_dir)]
    uploads = [
        tuple(map(upload.get, UPLOAD_SCHEMA))
        for upload in read_upload_records(messy_dir)
    ]
    actual = collect_records(replay_live_scores(spark, messy_dir))
    assert_same_rows(actual, list(reference_replay(calls, uploads, messy_dir)))
    assert {row["change"] for row in actual} == {None, "same", "flagged", "cleared"}


def test_replay_handles_ties_fractional_seconds_and_dst_transition(spark, small_dir):
    vocabulary = load_saved_vocabulary(spark, small_dir)
    before_dst = datetime(2026, 3, 8, 1, 30, 0, 900_000)
    payloads = [
        f'[{{"appName": "{row["app"]}"}}]'
        for row in read_table_records(small_dir, "saved_vocab")[10:13]
    ]
    uploads = [
        (1, None, before_dst),
        (1, payloads[0], before_dst),
        (1, payloads[1], before_dst),
        (1, payloads[2], datetime(2027, 1, 1)),
    ]
    uploads += [(2, None, before_dst), (3, payloads[0], None)]
    call_times = [
        before_dst,
        datetime(2026, 3, 8, 3, 30, 1),
        datetime(2026, 3, 8, 1, 30),
    ]
    calls = [
        (3 * apply_no + i, apply_no, "m", ts, 0.5)
        for apply_no in (1, 2, 3)
        for i, ts in enumerate(call_times)
    ]
    dfs = map(
        spark.createDataFrame,
        (calls * 2, uploads),
        map(schema_of, (TABLE_SCHEMAS["score_log"], UPLOAD_SCHEMA)),
    )
    actual = collect_records(
        replay_calls(
            *dfs, vocabulary, load_saved_model(spark, small_dir, *CLASSIFIER_PARTS)
        )
    )
    assert_same_rows(actual, list(reference_replay(calls, uploads, small_dir)))
    assert {row["age_seconds"] for row in actual} == {None, 0, 7_200}
