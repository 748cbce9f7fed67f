import numpy as np
import pytest
from pyspark.sql.functions import array_append, lit

from riskprint.operators.logistic import LogisticModel, Presence, fit_logistic
from riskprint.queries.labelled_sets_sql import WITH_SETS
from riskprint.tokens import TOKENS_COL
from tests.helpers import run_duckdb_query


@pytest.fixture(scope="module")
def sets(messy_dir):
    rows = run_duckdb_query(f"{WITH_SETS} FROM sets", messy_dir)
    columns = {
        name: np.array([row[name] for row in rows])
        for name in rows[0]
        if name != TOKENS_COL
    }
    sequences = [row[TOKENS_COL] or [] for row in rows]
    app_sets = [{token for token in tokens[:198] if token >= 5} for tokens in sequences]
    overlaps = np.array(
        [[len(left & right) for right in app_sets] for left in app_sets], float
    )
    weight = columns["count_weight"] * columns["year_weight"]
    return {
        **columns,
        "lists": sequences,
        "apps": app_sets,
        "overlaps": overlaps,
        "weight": weight,
        "trains": columns["split"] == "train",
    }


def reference_log_odds(gram_matrix, labels, weights):
    """Fit L2-regularised logistic regression on the Gram matrix by Newton's method and return each row's log odds."""
    num_rows = len(labels)
    normalised_weights = weights / weights.sum()
    params = np.zeros(num_rows + 1)
    design_matrix = np.hstack([gram_matrix, np.ones((num_rows, 1))])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-design_matrix @ params))
        residual = np.append(
            normalised_weights * (probs - labels) + 0.001 * params[:-1],
            params[:-1].sum(),
        )
        jacobian = (normalised_weights * probs * (1 - probs))[
            :, None
        ] * design_matrix + 0.001 * np.eye(num_rows, num_rows + 1)
        params -= 0.5 * np.linalg.solve(
            np.vstack([jacobian, np.append(np.ones(num_rows), 0)]), residual
        )
    return design_matrix @ params


def test_model_round_trip_preserves_scores_and_single_class_fit_returns_none(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [([0], 1), ([0, 1], 1), ([1], 0), ([], 0)], "apps array<int>, label int"
    )
    model, single_class_model = fit_logistic(
        df, "apps", Presence, 2, "label", [lit(1), "label"]
    )
    model.save(spark, str(tmp_path / "model.json"))
    loaded = LogisticModel.load(spark, str(tmp_path / "model.json"))
    log_odds_with_unseen_app = loaded.log_odds(array_append("apps", 99))
    assert single_class_model is None
    assert all(
        original_score == loaded_score and (original_score > 0) == label
        for original_score, loaded_score, label in df.select(
            model.log_odds("apps"), log_odds_with_unseen_app, "label"
        ).collect()
    )
