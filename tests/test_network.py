import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from riskprint.model.network import Network, gelu, softmax_cross_entropy
from riskprint.model.weights import (
    CLASSIFIER,
    MASKED_HEAD,
    Architecture,
    Model,
    ModelError,
)
from riskprint.operators.inference import _masked_predictions

INPUTS = [[2, 5, 4, 7, 5, 3], [2, 8, 9, 4, 3], [2, 3]]
MLM_TARGETS = [
    [-100, 5, 6, -100, -100, -100],
    [-100, -100, -100, 11, -100],
    [-100, -100],
]


def make_tiny_model(head, embedding_size=6):
    model = Model.untrained(
        Architecture(
            12, 8, embedding_size, hidden_size=8, layers=2, heads=2, ffn_size=10
        ),
        head,
        seed=1,
    )
    return model.with_values(
        model.values + np.random.default_rng(2).normal(0, 0.3, model.values.size)
    )


@pytest.mark.parametrize(("dtype", "error"), [(np.float64, 1e-14), (np.float32, 1e-6)])
def test_gelu_matches_exact_formula_within_dtype_tolerance(dtype, error):
    inputs = np.concatenate([np.linspace(-12, 12, 20_001), [-1e6, 1e6]]).astype(dtype)
    expected = [x * math.erfc(-x / math.sqrt(2)) / 2 for x in inputs.tolist()]
    np.testing.assert_allclose(gelu(inputs)[0], expected, rtol=error, atol=20 * error)


def test_packed_sequences_do_not_attend_to_each_other():
    network = Network(make_tiny_model(CLASSIFIER))
    sequences = [[2, 3], [2, 8, 0, 3], [2, 5, 5, 3], [2, 7, 6, 9, 4, 3]]
    unpacked = np.concatenate(
        [network.encode(np.array([tokens]))[0] for tokens in sequences], axis=1
    )
    positions = np.array([0, 3, 4, 9, 10, 15])
    packed, _ = network.encode(
        np.concatenate(sequences)[None], positions, np.array([2, 4, 4, 6])
    )
    np.testing.assert_allclose(packed, unpacked[:, positions], atol=1e-13)


def test_replacing_head_preserves_backbone_weights():
    pretrained = make_tiny_model(MASKED_HEAD).in_precision(np.float32)
    tensors = pretrained.with_new_head(CLASSIFIER, seed=9).tensors()
    assert "mlm_bias" not in tensors and tensors["classifier.weight"].shape == (2, 8)
    assert all(
        np.array_equal(tensor, pretrained.tensors()[name])
        for name, tensor in tensors.items()
        if "classifier" not in name
    )


def test_rejects_odd_attention_head_size():
    with pytest.raises(ModelError):
        Architecture(hidden_size=12, heads=4)


@pytest.mark.parametrize("layers", [1, 2, 3])
def test_leave_one_out_with_shared_first_layer_attention_matches_full_encoding(layers):
    rng = np.random.default_rng(6)
    architecture = Architecture(12, 64, 6, 8, layers, heads=2, ffn_size=10)
    model = Model.untrained(architecture, CLASSIFIER, seed=1)
    network = Network(
        model.with_values(model.values + rng.normal(0, 0.3, model.values.size))
    )
    sequences = rng.integers(12, size=(5, 40))
    is_omitted = rng.random((5, 40)) < 0.7
    cls_vectors = network.openings_without(sequences, is_omitted)
    expected = [
        network.encode(np.delete(sequences[row], position)[None])[0][0, 0]
        for row, position in np.argwhere(is_omitted)
    ]
    np.testing.assert_allclose(cls_vectors[is_omitted], expected, atol=1e-12)
    assert np.isnan(cls_vectors[~is_omitted]).all()
    assert np.array_equal(
        network.openings_without(sequences[2:3], is_omitted[2:3])[0],
        cls_vectors[2],
        equal_nan=True,
    )


@pytest.mark.parametrize("length", [2, 3, 8, 9, 10, 16, 17, 200])
def test_leave_one_out_supports_every_position_across_sequence_lengths(length):
    network = Network(make_tiny_model(CLASSIFIER))
    tokens = np.random.default_rng(length).integers(12, size=length)
    expected = [
        network.encode(np.delete(tokens, position)[None])[0][0, 0]
        for position in range(length)
    ]
    cls_vectors = network.openings_without(
        np.array([tokens, tokens]), np.ones((2, length), bool)
    )
    np.testing.assert_allclose(cls_vectors[0], expected, atol=1e-12)
    assert np.array_equal(cls_vectors[0], cls_vectors[1])


def test_classifier_last_block_computes_attention_only_for_cls_queries(monkeypatch):
    model = make_tiny_model(CLASSIFIER)
    original_attend = Network._attend
    query_counts = []
    input_ids = np.array([[2, 3, 2, 8, 9, 3, 2, 5, 5, 3]])
    lengths = np.array([2, 4, 4])

    def spy_attend(network, queries, *args):
        query_counts.append(len(queries) * queries.shape[2])
        return original_attend(network, queries, *args)

    def run_attention(positions):
        network = Network(
            model,
            model.with_values(np.zeros_like(model.values)),
            np.random.default_rng(3),
        )
        return network._attention(
            "b1.", lengths, np.array(positions), network._embed(input_ids)[0]
        )[0]

    expected = run_attention([0, 2, 6, 7])[:, :3]
    monkeypatch.setattr(Network, "_attend", spy_attend)
    np.testing.assert_allclose(run_attention([0, 2, 6]), expected, atol=1e-13)
    assert sum(query_counts) == 3


@pytest.mark.parametrize("layers", [1, 3])
def test_prediction_runs_last_feed_forward_only_on_masked_tokens(monkeypatch, layers):
    rng = np.random.default_rng(7)
    architecture = Architecture(12, 64, 6, 8, layers, heads=2, ffn_size=10)
    model = Model.untrained(architecture, MASKED_HEAD, seed=1)
    network = Network(
        model.with_values(model.values + rng.normal(0, 0.3, model.values.size))
    )
    sequences = rng.integers(12, size=(5, 40))
    is_target = rng.random((5, 40)) < 0.15
    logits, _ = network.token_logits(
        network.masked_head(network.encode(sequences)[0][is_target])[0]
    )
    original_feed_forward = Network._feed_forward
    token_counts = {}

    def spy_feed_forward(network, prefix, x):
        token_counts[prefix] = (
            token_counts.get(prefix, 0) + x.size // architecture.hidden_size
        )
        return original_feed_forward(network, prefix, x)

    monkeypatch.setattr(Network, "_feed_forward", spy_feed_forward)
    labels = pa.array(np.where(is_target, sequences, -100).tolist())
    losses = (
        _masked_predictions(network, 2, pa.array(sequences.tolist()), labels, 0)
        .flatten()
        .field("loss")
    )
    np.testing.assert_allclose(
        losses, softmax_cross_entropy(logits, sequences[is_target])[0], atol=1e-12
    )
    assert token_counts[f"b{layers - 1}."] == is_target.sum()


def measure_peak_memory(func):
    """Return the peak memory allocated by ``func``, in bytes, after a warm-up call populates the caches."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_inference_peak_memory_does_not_grow_with_layer_count(dtype):
    sequences = np.random.default_rng(8).integers(12, size=(32, 32))

    def measure_peak(layers):
        model = Model.untrained(
            Architecture(12, 32, 32, 64, layers, ffn_size=256), CLASSIFIER, seed=1
        )
        network = Network(model.in_precision(dtype))
        return measure_peak_memory(lambda: network.encode(sequences))

    assert measure_peak(6) < 1.1 * measure_peak(2)


def test_leave_one_out_peak_memory_is_bounded_for_batches_of_long_sequences():
    network = Network(make_tiny_model(CLASSIFIER))
    sequences = np.random.default_rng(10).integers(12, size=(5, 200))

    def measure_peak(batch_size):
        return measure_peak_memory(
            lambda: network.openings_without(
                sequences[:batch_size], np.ones((batch_size, 200), bool)
            )
        )

    assert measure_peak(5) < 1.5 * measure_peak(1)
