"""Tests for the yield models: least squares against NumPy, and tree models by holdout error."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    POSITION_COLUMNS,
    build_farm_features,
    select_columns,
    standardise_features,
    read_valid_farm_records,
)
from tests.support import assert_same_rows, column_values
from tilth.ml.yields import BOOSTED_MODELS, MEASURE_FEATURES
from tilth.plans import yields
from tilth.records import FARM_CATEGORIES, YIELD_COLUMN

with_nonempty_data = pytest.mark.parametrize("data", ["sample", "odd"])
PREDICTION_COLUMNS = {
    yields.yield_linear_predictions: {"linear": "predicted_yield"},
    yields.yield_forest_predictions: {"forest": "predicted_yield"},
    yields.yield_boosted_predictions: {name: name for name in BOOSTED_MODELS},
}


class ScoredRecords:
    """Query results aligned one-to-one with the valid farm records by ``seq``."""

    def __init__(self, rows, data_dir):
        self.rows = sorted(rows, key=lambda row: row["seq"])
        records = read_valid_farm_records(data_dir)
        assert column_values(self.rows, "seq") == column_values(records, "seq")
        assert column_values(self.rows, YIELD_COLUMN) == column_values(
            records, YIELD_COLUMN
        )
        self.train, self.test = self["split"] == "train", self["split"] == "test"
        assert (
            self.test.sum()
            == brute_force.holdout_size(len(records))
            == (~self.train).sum()
        )
        self.features = standardise_features(
            build_farm_features(records, records), self.train
        )
        self.training_mean = self[YIELD_COLUMN][self.train].mean()

    def __getitem__(self, column):
        return np.array(column_values(self.rows, column))

    def held_out_error(self, predictions):
        return float(((predictions - self[YIELD_COLUMN])[self.test] ** 2).mean())


def min_norm_weights(features, targets):
    return np.linalg.lstsq(features, targets - np.mean(targets), rcond=1e-9)[0]


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize("query", [yields.yield_boosting_curves])
def test_boosting_curves_decrease_from_baseline_mse(results, folders, query, data):
    scored = ScoredRecords(
        results(yields.yield_linear_predictions, data), folders[data]
    )
    curves = brute_force.group_rows(results(query, data), ["model"])
    assert [len(curves[name,]) for name in BOOSTED_MODELS] == [101, 101, 1001]
    for curve in curves.values():
        assert column_values(curve, "round_no") == list(range(len(curve)))
        assert curve[0]["train_rows"] == scored.train.sum()
        assert curve[0]["train_mse"] == pytest.approx(
            scored[YIELD_COLUMN][scored.train].var()
        )
        assert curve[0]["test_mse"] == pytest.approx(
            scored.held_out_error(scored.training_mean)
        )
        assert curve[-1]["test_mse"] <= curve[0]["test_mse"] / 2
        assert curve[-1]["train_mse"] <= curve[1]["train_mse"] / 2


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.farm_scaled_features])
def test_features_are_standardised_with_training_statistics(
    results, folders, query, data
):
    scored = ScoredRecords(results(query, data), folders[data])
    np.testing.assert_allclose(scored["features"], scored.features, atol=1e-9)


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.yield_linear_predictions])
def test_linear_predictions_match_least_squares(results, folders, query, data):
    scored = ScoredRecords(results(query, data), folders[data])
    weights = min_norm_weights(
        scored.features[scored.train], scored[YIELD_COLUMN][scored.train]
    )
    expected = scored.training_mean + scored.features @ weights
    np.testing.assert_allclose(scored["predicted_yield"], expected, atol=1e-7)


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.yield_linear_coefficients])
def test_coefficients_match_minimum_norm_solution(results, folders, query, data):
    records = read_valid_farm_records(folders[data])
    features = build_farm_features(records, records)
    targets = np.array(column_values(records, YIELD_COLUMN))
    weights = min_norm_weights(standardise_features(features, slice(None)), targets)
    expected_weights = {"intercept": targets.mean(), **dict(zip(features, weights))}
    expected_rows = [
        {"term": term, "weight": float(weight)}
        for term, weight in expected_weights.items()
    ]
    assert_same_rows(results(query, data), expected_rows, absolute=1e-7)


@with_nonempty_data
@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_models_halve_baseline_mse_and_score_identical_features_equally(
    results, folders, query, data
):
    scored = ScoredRecords(results(query, data), folders[data])
    for column in PREDICTION_COLUMNS[query].values():
        baseline_mse = scored.held_out_error(scored.training_mean)
        assert scored.held_out_error(scored[column]) <= baseline_mse / 2
        features_with_prediction = np.column_stack([scored.features, scored[column]])
        assert len(np.unique(features_with_prediction, axis=0)) == len(
            np.unique(scored.features, axis=0)
        )


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.yield_forest_predictions])
def test_forest_predictions_are_within_training_target_range(
    results, folders, query, data
):
    scored = ScoredRecords(results(query, data), folders[data])
    train_targets = scored[YIELD_COLUMN][scored.train]
    predictions = scored["predicted_yield"]
    assert (
        train_targets.min() <= predictions.min()
        and predictions.max() <= train_targets.max()
    )


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.yield_study])
def test_study_matches_individual_model_metrics_and_flags_best(
    results, folders, query, data
):
    expected = []
    for model_query, columns in PREDICTION_COLUMNS.items():
        scored = ScoredRecords(results(model_query, data), folders[data])
        for model, column in columns.items():
            mse = scored.held_out_error(scored[column])
            expected.append(
                {
                    "model": model,
                    "train_rows": int(scored.train.sum()),
                    "test_rows": int(scored.test.sum()),
                    "mse": mse,
                    "r2": 1 - mse / float(scored[YIELD_COLUMN][scored.test].var()),
                    "baseline_mse": scored.held_out_error(scored.training_mean),
                }
            )
    best = min(expected, key=lambda row: row["mse"])
    assert_same_rows(
        results(query, data), [{**row, "is_best": row is best} for row in expected]
    )


@with_nonempty_data
@pytest.mark.parametrize("query", [yields.yield_stream_scoring])
def test_stream_scoring_uses_model_fitted_on_stored_records(
    results, folders, query, data
):
    records = read_valid_farm_records(folders[data])
    lines = brute_force.accepted_farms(folders[data])
    known_categories = {
        name: set(column_values(records, name)) for name in FARM_CATEGORIES
    }
    scorable = [
        line
        for line in brute_force.drop_incomplete_rows(lines, MEASURE_FEATURES)
        if all(
            line[name] in categories for name, categories in known_categories.items()
        )
    ]
    features = build_farm_features(records + scorable, records, use_farm_code=False)
    train_features, stream_features = np.split(
        standardise_features(features, slice(len(records))), [len(records)]
    )
    targets = np.array(column_values(records, YIELD_COLUMN))
    for line, prediction in zip(
        scorable,
        targets.mean() + stream_features @ min_norm_weights(train_features, targets),
    ):
        line["prediction"] = float(prediction)

    output_columns = [*POSITION_COLUMNS, "farm_id", YIELD_COLUMN]
    expected = [
        select_columns(line, output_columns, predicted_yield=line.get("prediction"))
        for line in lines
    ]
    assert 0 < len(scorable) < len(lines)
    assert_same_rows(results(query, data), expected, absolute=1e-7)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        *PREDICTION_COLUMNS,
        yields.farm_scaled_features,
        yields.yield_linear_coefficients,
        yields.yield_boosting_curves,
        yields.yield_study,
        yields.yield_stream_scoring,
    ],
)
def test_empty_input_returns_no_rows(results, query, data):
    assert results(query, data) == []
