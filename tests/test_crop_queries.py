"""Check crop classifier outputs against a pure Python reference and verify holdout accuracy."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    POSITION_COLUMNS,
    drop_incomplete_rows,
    holdout_size,
    get_key,
    select_columns,
)
from tests.support import assert_same_rows, column_values, read_stored_table
from tilth.plans import crops
from tilth.records import SOIL_MEASURES

with_nonempty_data = pytest.mark.parametrize("data", ["sample", "odd"])
REFERENCE_PREPROCESSORS = {
    crops.crop_recommender: brute_force.prepared_files,
    crops.crop_model_from_feed: brute_force.prepared_feed,
}


def survivors(data_dir):
    return brute_force.prepare_samples(data_dir)[0]


def to_feature_matrix(rows):
    return np.array([get_key(row, SOIL_MEASURES) for row in rows], dtype=float)


def get_holdout_pairs(predictions):
    test_rows = [row for row in predictions if row["split"] == "test"]
    return [get_key(row, ["label", "predicted_label"]) for row in test_rows]


def assert_beats_majority_baseline(num_correct: int, supports) -> None:
    assert num_correct / sum(supports) >= max(supports) / sum(supports) + 0.4


def assert_accurate(pairs) -> None:
    supports = Counter(label for label, _ in pairs).values()
    assert_beats_majority_baseline(
        sum(label == prediction for label, prediction in pairs), supports
    )


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.soil_training_sets])
def test_training_sets_contain_encoded_and_standardised_clean_samples(
    results, folders, query, data
):
    samples = survivors(folders[data])
    splits = {row["seq"]: row["split"] for row in results(query, data)}
    test_size = holdout_size(len(samples))
    assert Counter(splits.values()) == {
        "test": test_size,
        "train": len(samples) - test_size,
    }

    labels = sorted(set(column_values(samples, "label")))
    features = {f"z_{name}": column_values(samples, name) for name in SOIL_MEASURES}
    expected = [
        select_columns(
            sample,
            ["seq"],
            split=splits[sample["seq"]],
            label_code=labels.index(sample["label"]),
        )
        | dict(zip(features, scaled))
        for sample, scaled in zip(
            samples, brute_force.standardise_features(features, slice(None)).tolist()
        )
    ]
    assert_same_rows(results(query, data), expected, absolute=1e-9)


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_forest_predictions])
def test_forest_scores_every_clean_sample_and_beats_baseline(
    results, folders, query, data
):
    samples = survivors(folders[data])
    rows = results(query, data)
    cols = ["seq", "label"]
    assert_same_rows(
        [select_columns(row, cols) for row in rows],
        [select_columns(row, cols) for row in samples],
    )
    train_labels = {row["label"] for row in rows if row["split"] == "train"}
    assert set(column_values(rows, "predicted_label")) <= train_labels
    assert len(get_holdout_pairs(rows)) == holdout_size(len(samples))
    assert_accurate(get_holdout_pairs(rows))


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_classification_report])
def test_classification_report_matches_holdout_predictions(results, query, data):
    pairs = get_holdout_pairs(results(crops.crop_forest_predictions, data))
    assert_same_rows(results(query, data), brute_force.class_report(pairs))


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_confusion_counts])
def test_confusion_counts_match_holdout_predictions(results, query, data):
    pair_counts = Counter(
        get_holdout_pairs(results(crops.crop_forest_predictions, data))
    )
    expected = [
        {"label": label, "predicted_label": prediction, "samples": count}
        for (label, prediction), count in pair_counts.items()
    ]
    assert_same_rows(results(query, data), expected)


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_measure_importance])
def test_permutation_importance_equals_accuracy_drop_of_same_forest(
    results, query, data
):
    pairs = get_holdout_pairs(results(crops.crop_forest_predictions, data))
    rows = results(query, data)
    num_correct = sum(label == prediction for label, prediction in pairs)
    assert column_values(rows, "measure") == SOIL_MEASURES
    assert {get_key(row, ["test_rows", "correct"]) for row in rows} == {
        (len(pairs), num_correct)
    }
    assert all(
        row["importance"] == (num_correct - row["shuffled_correct"]) / len(pairs)
        for row in rows
    )
    assert max(column_values(rows, "importance")) > 0


@with_nonempty_data
@pytest.mark.parametrize("query", REFERENCE_PREPROCESSORS)
def test_pipeline_holds_out_a_fifth_of_clean_samples(results, folders, query, data):
    label_counts = Counter(
        column_values(REFERENCE_PREPROCESSORS[query](folders[data]), "label")
    )
    rows = sorted(results(query, data), key=lambda row: row["label"])
    assert [get_key(row, ["label", "samples"]) for row in rows] == sorted(
        label_counts.items()
    )
    assert all(row["correct"] <= row["support"] <= row["samples"] for row in rows)
    assert sum(column_values(rows, "support")) == holdout_size(label_counts.total())
    assert_beats_majority_baseline(
        sum(column_values(rows, "correct")), column_values(rows, "support")
    )


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_recommender])
def test_recommender_encodes_labels_in_sorted_order(results, query, data):
    rows = sorted(results(query, data), key=lambda row: row["label"])
    assert column_values(rows, "label_code") == list(range(len(rows)))
    assert sum(column_values(rows, "predicted")) == sum(column_values(rows, "support"))


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_saved_model_scoring])
def test_plot_recommendations_mostly_match_nearest_neighbour(
    results, folders, query, data
):
    samples = survivors(folders[data])
    plots = read_stored_table(folders[data], "plot_samples")
    complete_plots = drop_incomplete_rows(plots, SOIL_MEASURES)
    rows = results(query, data)
    crop_by_seq = {row["seq"]: row["recommended_crop"] for row in rows if row["scored"]}
    assert sorted(column_values(rows, "seq")) == sorted(column_values(plots, "seq"))
    assert sorted(crop_by_seq) == sorted(column_values(complete_plots, "seq"))
    assert all(row["recommended_crop"] is None for row in rows if not row["scored"])
    assert set(crop_by_seq.values()) <= set(column_values(samples, "label"))

    features = to_feature_matrix(samples)
    distances = (
        ((to_feature_matrix(complete_plots)[:, None] - features) / features.std(axis=0))
        ** 2
    ).sum(axis=2)
    nearest = [samples[idx]["label"] for idx in distances.argmin(axis=1)]
    assert (
        np.mean(
            [
                crop_by_seq[plot["seq"]] == label
                for plot, label in zip(complete_plots, nearest)
            ]
        )
        >= 0.6
    )


@with_nonempty_data
@pytest.mark.parametrize("query", [crops.crop_stream_scoring])
def test_stream_scores_every_complete_record_consistently(
    results, folders, query, data
):
    lines = drop_incomplete_rows(brute_force.valid_soil(folders[data]), SOIL_MEASURES)
    rows = results(query, data)
    cols = [*POSITION_COLUMNS, "label"]
    assert_same_rows(
        [select_columns(row, cols) for row in rows],
        [select_columns(line, cols) for line in lines],
    )
    assert_accurate([get_key(row, ["label", "predicted_label"]) for row in rows])

    crop_by_position = {
        get_key(row, POSITION_COLUMNS): row["predicted_label"] for row in rows
    }
    for group in brute_force.group_rows(lines, SOIL_MEASURES).values():
        assert (
            len({crop_by_position[get_key(line, POSITION_COLUMNS)] for line in group})
            == 1
        )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        *REFERENCE_PREPROCESSORS,
        crops.soil_training_sets,
        crops.crop_forest_predictions,
        crops.crop_classification_report,
        crops.crop_confusion_counts,
        crops.crop_measure_importance,
        crops.crop_saved_model_scoring,
        crops.crop_stream_scoring,
    ],
)
def test_empty_input_returns_no_rows(results, query, data):
    assert results(query, data) == []
