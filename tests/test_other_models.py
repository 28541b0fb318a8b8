"""Tests checking linear models, blending and the neural network against their defining equations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from caseloom.models import network, vectors
from caseloom.models.blending import Blend
from caseloom.models.elastic_net import fit_elastic_net, moments_by_fold
from caseloom.models.network import network_probabilities
from caseloom.plans import encoding_sql, validation_sql
from tests.support import pairwise_auc, run_sql

FEATURES = ["small", "large", "copy", "flat"]


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    small, large = rng.normal(size=(2, 500)) * [[0.05], [1000]]
    target = (20 * small + large / 1000 + rng.normal(size=500) > 1).astype(int)
    columns = {
        "small": small,
        "large": large,
        "copy": large,
        "flat": 3.0,
        "target": target,
    }
    return pd.DataFrame(
        {"case_id": range(500), "fold": np.arange(500) % 5 + 1} | columns
    )


def test_elastic_net_satisfies_kkt_conditions_on_dense_matrix(spark, medium_store):
    cells = run_sql(encoding_sql.DENSE_MATRIX_CELLS, medium_store).to_pandas()
    matrix = cells.pivot(index="case_id", columns="column_name", values="number_value")
    folds = (
        run_sql(validation_sql.WEEK_FOLDS, medium_store)
        .sort_by("case_id")["fold"]
        .to_numpy()
    )
    features = matrix.drop(columns=["week_num", "target"]).to_numpy()
    target = matrix.target.to_numpy()
    table = pa.table({"fold": folds, "target": target, "features": list(features)})
    moments = moments_by_fold(spark.createDataFrame(table))
    for fold in range(1, 6):
        weights, intercept = fit_elastic_net(
            [
                fold_moments
                for fold_id, fold_moments in moments.items()
                if fold_id != fold
            ],
            l1=0.5,
            l2=0.5,
        )
        x = features[folds != fold]
        residuals = (target - features @ weights - intercept)[folds != fold]
        neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(x) - 0.5 * weights
        violations = np.where(
            weights == 0,
            np.abs(neg_gradient) - 0.5,
            np.abs(neg_gradient - 0.5 * np.sign(weights)),
        )
        assert (
            abs(residuals.mean()) < 1e-10
            and (violations / np.sqrt(x.var(axis=0) + 0.5)).max() < 1e-10
        )
        assert 0 < np.count_nonzero(weights) < len(weights)


def test_blend_regularizes_intercept_and_weights(spark, cases, tmp_path):
    blend = Blend.fit(spark.createDataFrame(cases), ["small", "large"], penalty=0.1)
    x = np.column_stack([np.ones(500), cases.small, cases.large])
    expected = np.linalg.solve(
        x.T @ x / 500 + 0.1 * np.eye(3), x.T @ cases.target / 500
    )
    assert [blend.intercept, *blend.weights.values()] == pytest.approx(expected)
    blend.save(spark, f"{tmp_path}/blend.json")
    assert Blend.load(spark, f"{tmp_path}/blend.json") == blend


def test_networks_are_independent_of_partitioning_and_resume_from_saved_state(
    spark, cases, tmp_path, monkeypatch
):
    monkeypatch.setattr(vectors, "MIN_ROWS_PER_TASK", 50)
    monkeypatch.setattr(network, "HIDDEN_LAYERS", (16, 16))

    def train(n_partitions: int, folder: str) -> tuple[float, dict]:
        df = spark.createDataFrame(cases).repartition(n_partitions)
        predictions_df, losses = network_probabilities(
            df, FEATURES, 8, f"{tmp_path}/{folder}"
        )
        predictions = predictions_df.toArrow()
        return pairwise_auc(predictions["probability"], predictions["target"]), losses

    (auc, losses), (repartitioned_auc, _), (_, resumed_losses) = (
        train(1, "first"),
        train(3, "second"),
        train(1, "first"),
    )
    assert auc > 0.8 and repartitioned_auc == pytest.approx(auc, abs=0.01)
    for fold in range(1, 6):
        assert (
            resumed_losses[fold][-1]
            < resumed_losses[fold][0]
            == pytest.approx(losses[fold][-1])
        )
