import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskprint.model.weights import (
    BACKBONE,
    CLASSIFIER,
    Architecture,
    Model,
    ModelError,
)
from riskprint.operators.explanations import explain_flagged_lists
from riskprint.operators.inference import Scorer
from riskprint.plans.scoring import CLASSIFIER_PARTS, score_uploads
from riskprint.queries import inference, streams
from riskprint.queries.examples import mask_validation_examples
from riskprint.queries.labelled_sets_sql import FINETUNE_PREPARE_SETS_SQL
from riskprint.queries.uploads_sql import WITH_SAVED_ENCODING
from riskprint.sources.models import load_model, save_model, load_saved_model
from riskprint.sources.tables import read_table, read_uploads, table_path
from riskprint.tokens import MASK, IGNORE_INDEX, TOKENS_COL
from riskprint.vocabulary import Vocabulary
from tests.helpers import (
    ReferenceModel,
    assert_same_rows,
    group_records,
    reference_auc,
    reference_ks,
    reference_psi,
    collect_records,
    run_duckdb_query,
    read_table_records,
)


@pytest.fixture(scope="module")
def plain(messy_dir):
    return ReferenceModel(messy_dir)


@pytest.fixture(scope="module")
def lists(messy_dir):
    return [
        (row["apply_no"], row[TOKENS_COL])
        for row in read_table_records(messy_dir, "encoded_lists")
    ]


def test_embeddings_match_reference(spark, messy_dir, plain, lists):
    expected = [
        {"apply_no": apply_no, "embedding": plain.embedding(tokens).tolist()}
        for apply_no, tokens in lists
    ]
    assert_same_rows(
        collect_records(inference.extract_list_embeddings(spark, messy_dir)), expected
    )


def test_encoded_list_scores_match_reference(spark, messy_dir, plain, lists):
    expected = [
        {"apply_no": apply_no, "probs": plain.default_probability(tokens)}
        for apply_no, tokens in lists
    ]
    assert_same_rows(
        collect_records(inference.score_encoded_lists(spark, messy_dir)), expected
    )


def test_batch_and_streaming_upload_scores_match_reference(spark, messy_dir, plain):
    expected_batch, expected_stream = [], []
    for row in run_duckdb_query(
        f"{WITH_SAVED_ENCODING} SELECT *, uploaded_at::DATE AS uploaded_on FROM encoded",
        messy_dir,
    ):
        tokens = row[TOKENS_COL] or []
        scored_row = {
            "apply_no": row["apply_no"],
            "probs": plain.default_probability(tokens),
        }
        expected_batch.append(
            {**scored_row, "apps": len(tokens), "unknown": tokens.count(1)}
        )
        if row["source"] == "uploads_extra":
            expected_stream.append({**scored_row, "uploaded_on": row["uploaded_on"]})
    assert_same_rows(
        collect_records(inference.score_raw_uploads(spark, messy_dir)), expected_batch
    )
    assert_same_rows(
        collect_records(streams.stream_score_uploads(spark, messy_dir)), expected_stream
    )


def test_out_of_time_evaluation(spark, messy_dir, plain):
    rows = run_duckdb_query(
        f"{FINETUNE_PREPARE_SETS_SQL} WHERE split = 'oot'", messy_dir
    )
    scores = [plain.default_probability(row[TOKENS_COL]) for row in rows]
    labels = [row["dpd5_ever"] for row in rows]
    expected = {
        "n": len(rows),
        "positives": sum(labels),
        "auc": reference_auc(scores, labels),
        "ks": reference_ks(scores, labels),
    }
    assert_same_rows(
        collect_records(inference.evaluate_out_of_time(spark, messy_dir)), [expected]
    )


def test_score_psi_between_train_and_out_of_time_splits(spark, messy_dir, plain):
    splits = group_records(
        run_duckdb_query(FINETUNE_PREPARE_SETS_SQL, messy_dir), "split"
    )
    train, oot = (
        [plain.default_probability(row[TOKENS_COL]) for row in splits[split]]
        for split in ("train", "oot")
    )
    expected = [
        len(train),
        len(oot),
        np.mean(train),
        np.mean(oot),
        reference_psi(train, oot, np.quantile(train, np.arange(1, 10) / 10)),
    ]
    assert list(
        inference.saved_model_score_psi(spark, messy_dir).first()
    ) == pytest.approx(expected)


def test_top_k_predictions_for_masked_latest_app(spark, messy_dir, plain, lists):
    expected = []
    for apply_no, tokens in lists:
        if tokens:
            (probs,) = plain.token_chances([2, MASK, *tokens[1:198], 3], [1])
            top_tokens = np.argsort(-probs, kind="stable")[:5].tolist()
            expected.append(
                {
                    "apply_no": apply_no,
                    "label": tokens[0],
                    "top_tokens": top_tokens,
                    "label_prob": probs[tokens[0]],
                }
            )
    assert_same_rows(
        collect_records(inference.predict_masked_app(spark, messy_dir)), expected
    )


def test_validation_losses(spark, messy_dir, plain):
    expected = []
    for row in collect_records(mask_validation_examples(spark, messy_dir)):
        input_ids, labels = (
            row[name][: sum(row["attention_mask"])] for name in ("input_ids", "labels")
        )
        positions = [
            position for position, label in enumerate(labels) if label != IGNORE_INDEX
        ]
        losses = [
            -np.log(probs[labels[position]])
            for position, probs in zip(
                positions, plain.token_chances(input_ids, positions)
            )
        ]
        metrics = {
            "targets": len(positions),
            "loss": np.mean(losses) if losses else None,
        }
        expected.append(
            {
                "apply_no": row["apply_no"],
                "input_ids": input_ids,
                "labels": labels,
                **metrics,
            }
        )
    assert_same_rows(
        collect_records(inference.validate_masked_model(spark, messy_dir)), expected
    )


def test_scores_are_bitwise_identical_across_batch_sizes(spark, medium_dir):
    model = load_saved_model(spark, medium_dir, *CLASSIFIER_PARTS)
    lists_df = read_table(spark, medium_dir, "encoded_lists")
    batched, unbatched = (
        sorted(
            df.select(
                Scorer(spark, model, batch_size).default_probability(TOKENS_COL)
            ).collect()
        )
        for df, batch_size in ((lists_df, 256), (lists_df.repartition(7), 1))
    )
    assert batched == unbatched


def test_model_round_trip_preserves_architecture_and_weights(spark, tmp_path):
    model = Model.untrained(
        Architecture(20, 16, 8, 8, layers=3, heads=2, ffn_size=4), CLASSIFIER, seed=1
    )
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path), model.parts)
    assert loaded.architecture == model.architecture and np.array_equal(
        loaded.values, model.values
    )


def write_modified_weights(data_dir, output_dir, transform):
    table = pq.read_table(table_path(data_dir, "model_weights"))
    pq.write_table(
        pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
        output_dir / "weights.parquet",
    )
    return str(output_dir / "weights.parquet")


@pytest.mark.parametrize(
    "alter",
    [
        lambda rows: [row for row in rows if row["tensor"] != "b1.k.weight"],
        lambda rows: [
            row for row in rows if (row["tensor"], row["row_no"]) != ("b1.k.weight", 3)
        ],
        lambda rows: [
            {**row, "vals": row["vals"][1:]} if row["tensor"] == "b1.k.weight" else row
            for row in rows
        ],
        lambda rows: [
            {**row, "vals": [np.nan] * 32} if row["tensor"] == "b1.k.weight" else row
            for row in rows
        ],
    ],
)
def test_load_error_names_missing_or_corrupt_tensor(spark, small_dir, tmp_path, alter):
    with pytest.raises(ModelError, match="b1.k.weight"):
        load_model(spark, write_modified_weights(small_dir, tmp_path, alter), BACKBONE)


def test_backbone_loads_without_heads_and_logs_unexpected_tensors(
    spark, small_dir, tmp_path, caplog
):
    def rename_classifier(rows):
        return [
            {**row, "tensor": row["tensor"].replace("classifier", "pooler")}
            for row in rows
        ]

    assert (
        load_model(
            spark,
            write_modified_weights(small_dir, tmp_path, rename_classifier),
            BACKBONE,
        ).parts
        == BACKBONE
    )
    assert "pooler.weight" in caplog.text


def test_rejects_token_ids_outside_model_vocabulary(spark, small_dir):
    model = Model.untrained(
        Architecture(6, 16, 8, 8, layers=1, ffn_size=4), CLASSIFIER, seed=1
    )
    with pytest.raises(ModelError, match="6 of 7 tokens"):
        score_uploads(read_uploads(spark, small_dir), Vocabulary(("a", "b")), model)
    with pytest.raises(Exception, match="no vector"):
        spark.createDataFrame([([-1],)], "tokens array<int>").select(
            Scorer(spark, model).embedding("tokens")
        ).collect()


def test_flagged_list_explanations_match_leave_one_out_reference(
    spark, messy_dir, plain, lists
):
    app_names = {
        row["token"]: row["app"] for row in read_table_records(messy_dir, "saved_vocab")
    }
    expected = []
    for apply_no, tokens in lists:
        truncated = (tokens or [])[:198]
        probs = plain.default_probability(truncated)
        apps = {token for token in truncated if token >= 5 and probs > 0.5}
        ablations = sorted(
            (
                plain.default_probability(
                    [other for other in truncated if other != app]
                ),
                app,
            )
            for app in apps
        )
        for rank, (probs_without, token) in enumerate(ablations, 1):
            reason = {
                "token": token,
                "app": app_names[token],
                "probs_without": probs_without,
                "reason_rank": rank,
            }
            expected.append({"apply_no": apply_no, "probs": probs, **reason})
    assert expected
    assert_same_rows(
        collect_records(inference.explain_flagged_scores(spark, messy_dir)), expected
    )


def test_explanations_handle_duplicate_rows_null_ids_and_lists_without_apps(spark):
    model = Model.untrained(
        Architecture(30, 24, 8, 8, layers=2, heads=2, ffn_size=4), CLASSIFIER, seed=1
    )
    apps = [*range(5, 25), 7]
    vocabulary = Vocabulary(tuple(f"app{i}" for i in range(25)))
    rows = [(1, apps), (1, apps), (None, apps), (2, None), (3, []), (4, [1, 0])]
    df = spark.createDataFrame(rows, f"apply_no bigint, {TOKENS_COL} array<int>")
    result = explain_flagged_lists(
        df, Scorer(spark, model), vocabulary, threshold=0
    ).collect()
    null_id_reasons = sorted(row[1:] for row in result if row.apply_no is None)
    assert [row[1] for row in null_id_reasons] == [*range(5, 25)]
    assert sorted(row[1:] for row in result if row.apply_no is not None) == sorted(
        null_id_reasons * 2
    )


def test_loads_safetensors_checkpoint(spark, tmp_path):
    model = Model.untrained(
        Architecture(30, 12, 2, 4, layers=2, heads=2, ffn_size=6), CLASSIFIER, seed=1
    )
    top_level_names = {
        "emb_norm": "app_embeddings.LayerNorm",
        "proj": "app_embeddings.proj",
        "classifier": "classifier",
    }
    block_names = {
        "ffn_in": "intermediate",
        "ffn_out": "output",
        "ln1": "ln1",
        "ln2": "ln2",
    }
    block_names |= {name: f"attention.{name}_proj" for name in ("q", "k", "v", "out")}
    layer_names = top_level_names | {
        f"b{n}.{name}": f"bert.layers.{n}.{checkpoint_name}"
        for n in (0, 1)
        for name, checkpoint_name in block_names.items()
    }
    header = {"__metadata__": {"format": "pt"}}
    data = b""
    for name, tensor in model.tensors().items():
        layer, _, param_name = name.rpartition(".")
        checkpoint_name = (
            f"{layer_names[layer]}.{param_name}"
            if layer
            else "app_embeddings.word_embeddings.weight"
        )
        header[checkpoint_name] = {
            "dtype": "F32",
            "shape": tensor.shape,
            "data_offsets": [len(data), len(data) + tensor.nbytes],
        }
        data += tensor.tobytes()
    header_bytes = json.dumps(header).encode()
    content = len(header_bytes).to_bytes(8, "little") + header_bytes + data
    (tmp_path / "model.safetensors").write_bytes(content)
    (tmp_path / "config.json").write_text(
        '{"app_config": {"num_attention_heads": 2, "max_position_embeddings": 12}}'
    )

    loaded = load_model(spark, str(tmp_path), CLASSIFIER_PARTS)
    assert loaded.architecture == model.architecture and np.array_equal(
        loaded.values, model.values
    )
    (tmp_path / "model.safetensors").write_bytes(content[:-4])
    with pytest.raises(ModelError, match="damaged"):
        load_model(spark, str(tmp_path), CLASSIFIER_PARTS)


def test_upload_encoding_and_scoring_use_single_python_eval_node(
    spark, small_dir, capsys
):
    uploads_df = read_table(spark, small_dir, "uploads_ok")
    model = load_saved_model(spark, small_dir, *CLASSIFIER_PARTS)
    score_uploads(uploads_df, Vocabulary(("a", "b")), model).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == plan.count("apply_model(") == 1


@pytest.mark.parametrize("sharpness", [1, 10_000])
def test_leave_one_out_scores_match_rescoring_with_app_removed(spark, sharpness):
    model = Model.untrained(
        Architecture(20, 10, 8, 8, layers=2, heads=2, ffn_size=4), CLASSIFIER, seed=1
    )
    model = model.with_values(
        model.values + np.random.default_rng(2).normal(0, 0.3, model.values.size)
    )
    model.tensors()["b0.q.weight"][...] *= sharpness
    sequences = [
        None,
        [],
        [1, 1],
        [7],
        [7, 7],
        [9, 1, 7, 0, 9, 8],
        [*range(5, 13), 5, 19],
    ]
    scorer = Scorer(spark, model)
    df = spark.createDataFrame([(tokens,) for tokens in sequences], "tokens array<int>")
    ablations_df = df.withColumn(
        "trials", scorer.probabilities_without("tokens")
    ).selectExpr("tokens", "inline(trials)")
    ablations_df = ablations_df.selectExpr(
        "probs_without", "array_remove(slice(tokens, 1, 8), token) AS rest"
    )
    result = ablations_df.select(
        "probs_without", scorer.default_probability("rest")
    ).collect()
    assert len(result) == 13 and [row[0] for row in result] == pytest.approx(
        [row[1] for row in result], abs=1e-12
    )
