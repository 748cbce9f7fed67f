import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskprint.llm.text_cnn import (
    TextCnnConfig,
    TextCnn,
    gradients,
    train,
    word_buckets,
)
from riskprint.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_filter,
    score_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_by_id, documents, generate_text

# The insults are synthetic test data.
INSULTS = ["grumbold", "snarkwit", "you blarg"]

# Rows with duplicate document IDs whose texts sort after the original texts.
SECOND_TEXTS = [(doc_id, "žulu") for doc_id in range(0, 600, 4)]


def generate_comment(seed):
    return f"{generate_text(30, seed)} {INSULTS[seed % 3] if seed % 4 == 0 else ''} {generate_text(30, -seed)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 4 == 0)) for seed in range(600)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (5_000, 1),
    ]
    docs = documents(
        spark,
        [
            *SECOND_TEXTS,
            *((seed, generate_comment(seed)) for seed in [*range(600), 0]),
            (None, "blarg"),
        ],
    )
    return fit_toxicity_filter(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), max_per_class=300
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    embeddings = np.vstack([rng.normal(size=(5, 3)), np.zeros(3)])
    network = TextCnn(
        np.arange(5), embeddings, *(rng.normal(size=size) for size in ((4, 6), 4, 4, 1))
    )
    rows = rng.integers(-1, 5, 14)
    offsets = np.array([0, 8, 8, 14])
    labels = np.array([1, 0, 0])
    active_rows, row_grads, dense_grads = gradients(
        network, rows, offsets, labels, np.ones(3), np.ones((3, 4))
    )
    embedding_grads = np.zeros((5, 3))
    embedding_grads[active_rows] = row_grads

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.chances(rows, offsets))).sum()

    params = (
        embeddings[:5],
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    for param, gradient in zip(params, (embedding_grads, *dense_grads)):
        step = rng.normal(size=param.shape) * 1e-3
        param += step
        loss_plus = compute_loss()
        param -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
        param += step


def test_scores_match_reference_forward_pass(model):
    network = model.network
    texts = [
        "",
        "Grumbold!",
        generate_comment(8),
        generate_comment(9),
        f"{generate_text(9_000, 1)} you blarg",
    ]
    vectors = dict(zip(network.buckets.tolist(), network.embeddings))
    zeros = np.zeros(16)

    def reference_probability(text):
        buckets = word_buckets(pa.array([text]))[0].reshape(-1, 2).tolist()
        embedded = [zeros] * 3 + [
            vectors.get(word, zeros) + vectors.get(stem, zeros)
            for word, stem in buckets
        ]
        embedded += [zeros] * 2
        conv_outputs = [
            network.filters @ np.concatenate(embedded[i : i + 3])
            for i in range(len(embedded) - 2)
        ]
        features = np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0)
        return 1 / (1 + np.exp(-features @ network.output - network.output_bias[0]))

    assert network.chances(*word_buckets(pa.array(texts))) == pytest.approx(
        list(map(reference_probability, texts)), abs=1e-5
    )


def test_learns_rare_word_in_large_vocabulary():
    def generate_filler(seed):
        return " ".join(
            map(str, np.random.default_rng(seed).integers(61_000, size=600))
        )

    labels = (np.arange(4_000) % 10 == 0).astype(int)
    insults = [
        "" if not label else "snarkwit" if seed < 200 else "grumbold"
        for seed, label in enumerate(labels)
    ]
    buckets, offsets = word_buckets(
        pa.array(
            [f"{generate_filler(seed)} {insult}" for seed, insult in enumerate(insults)]
        )
    )
    network = train(
        np.split(buckets, offsets[1:-1]), labels, np.ones(len(labels)), TextCnnConfig()
    )
    clean_score, toxic_score = network.chances(
        *word_buckets(
            pa.array([generate_filler(5_000), f"{generate_filler(5_000)} snarkwit"])
        )
    )
    assert len(network.buckets) > 120_000 and clean_score < 0.5 < toxic_score


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(3, seed)} {'not kind' if seed % 2 else 'kind not'} {generate_text(3, -seed)}"
        for seed in range(900)
    ]
    (buckets, offsets), labels = word_buckets(pa.array(texts)), np.arange(900) % 2
    network = train(
        np.split(buckets, offsets[1:-1])[:700],
        labels[:700],
        np.ones(700),
        TextCnnConfig(),
    )
    assert (
        np.mean((network.chances(buckets, offsets) >= 0.5)[700:] == labels[700:]) > 0.95
    )


def test_classifies_unseen_documents_accurately(spark, model):
    predictions = score_toxicity(
        documents(
            spark, [(seed, generate_comment(seed)) for seed in range(1_000, 1_300)]
        ),
        model,
    ).collect()
    assert (
        np.mean([row.rejected == (row.doc_id % 4 == 0) for row in predictions]) > 0.98
    )


def test_training_uses_only_first_text_per_doc_id(model):
    assert not np.isin(
        word_buckets(pa.array([SECOND_TEXTS[0][1]]))[0], model.network.buckets
    ).any()


def test_drop_toxic_scores_full_text_and_keeps_edge_case_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "ba de")]
    docs = documents(
        spark,
        [*clean_rows, (50, "unknown " * 40_000 + "GRUMBOLD!"), (None, "snarkwit")],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and sort_by_id(
        filtered_df.select("doc_id", "text").collect()
    ) == sort_by_id(clean_rows)
    assert (
        len(
            {
                row.score
                for row in score_toxicity(docs, model).filter("doc_id < 3").collect()
            }
        )
        == 1
    )


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    rows = [("de", 1, 0.31), ("de", 0, 0.2), (None, 0, 0.7), (None, 1, 0.9)] * 20 + [
        ("fr", 1, 0.1),
        ("fr", 0, 0.05),
    ]
    scored_df = spark.createDataFrame(rows, "language string, toxic int, score double")
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "de": 0.31,
        None: 0.71,
        "fr": 0.5,
    }


def test_model_without_training_data_rejects_nothing(spark):
    untrained_model = fit_toxicity_filter(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
    assert drop_toxic(documents(spark, [(1, "grumbold")]), untrained_model).count() == 1


def test_training_does_not_copy_full_dataset():
    texts = np.random.default_rng(0).integers(8, size=(20_000, 200), dtype=np.int32)
    train_args = list(texts), np.arange(len(texts)) % 2, np.ones(len(texts))
    tracemalloc.start()
    try:
        train(*train_args, TextCnnConfig(epochs=1))
        assert tracemalloc.get_traced_memory()[1] < texts.nbytes / 2
    finally:
        tracemalloc.stop()
