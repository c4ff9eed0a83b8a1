"""Check that approximate and sampling queries stay within tolerance of the exact results."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    assert_near_quantile,
    drop_incomplete_rows,
    finite_or_none,
    select_columns,
)
from tests.support import assert_same_rows, column_values, read_stored_table
from tilth.operators.quantiles import QUARTILES
from tilth.plans import farm, soil, yields
from tilth.records import (
    FARM_LAYOUT,
    FARM_CATEGORIES,
    FARM_MEASURES,
    SOIL_LAYOUT,
    SOIL_MEASURES,
)

pytestmark = pytest.mark.parametrize("data", ["larger", "odd", "empty"])


def read_finite_values(data_dir, measure):
    values = column_values(read_stored_table(data_dir, "farm_records"), measure)
    return [value for value in values if finite_or_none(value) is not None]


@pytest.mark.parametrize("query", [farm.farm_quartiles_approx])
def test_approx_quartiles_are_within_rank_tolerance(results, folders, query, data):
    assert column_values(results(query, data), "measure") == FARM_MEASURES
    for row in results(query, data):
        values = read_finite_values(folders[data], row["measure"])
        assert row["value_count"] == len(values)
        assert row["min_value"] == min(values, default=None)
        assert row["max_value"] == max(values, default=None)
        for name, probability in QUARTILES.items():
            assert_near_quantile(row[name], values, probability, 0.001)


@pytest.mark.parametrize("query", [farm.farm_distinct_counts_approx])
def test_distinct_estimates_are_within_five_percent(results, folders, query, data):
    records = read_stored_table(folders[data], "farm_records")
    assert column_values(results(query, data), "column_name") == FARM_LAYOUT.names
    for row in results(query, data):
        values = [
            value
            for value in column_values(records, row["column_name"])
            if value is not None
        ]
        non_missing = [
            value for value in values if isinstance(value, str) or not math.isnan(value)
        ]
        assert row["present"] == len(non_missing)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(non_missing)), rel=0.05
        )


@pytest.mark.parametrize("query", [soil.soil_outlier_removal_approx])
def test_outlier_counts_are_exact_for_approx_iqr_bounds(results, folders, query, data):
    samples = drop_incomplete_rows(
        read_stored_table(folders[data], "soil_samples"), SOIL_LAYOUT.names
    )
    remaining = brute_force.distinct(samples, SOIL_LAYOUT.names)
    steps = sorted(results(query, data), key=lambda step: step["round_no"])
    assert column_values(steps, "measure") == SOIL_MEASURES
    for step in steps:
        measure, q1, q3 = step["measure"], step["q1"], step["q3"]
        assert step["rows_in"] == len(remaining)
        assert_near_quantile(q1, column_values(remaining, measure), 0.25, 0.001)
        assert_near_quantile(q3, column_values(remaining, measure), 0.75, 0.001)
        if remaining:
            assert step["lower_bound"] == q1 - 1.5 * (q3 - q1)
            assert step["upper_bound"] == q3 + 1.5 * (q3 - q1)
        remaining = [
            row
            for row in remaining
            if step["lower_bound"] <= row[measure] <= step["upper_bound"]
        ]
        assert step["rows_out"] == len(remaining)


@pytest.mark.parametrize("query", [farm.farm_diagonal_densities_approx])
def test_diagonal_densities_approximate_exact_kde(results, folders, query, data):
    curves = brute_force.group_rows(results(query, data), ["measure"])
    assert len(curves) == (0 if data == "empty" else len(FARM_MEASURES))
    for (measure,), points in curves.items():
        values = np.array(read_finite_values(folders[data], measure))
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact = brute_force.kernel_density(values, grid, bandwidth)
        points.sort(key=lambda point: point["point"])
        assert column_values(points, "x") == pytest.approx(grid)
        assert column_values(points, "bandwidth") == pytest.approx([bandwidth] * 200)
        assert column_values(points, "density") == pytest.approx(
            exact, abs=0.001 * exact.max()
        )
        assert min(column_values(points, "density")) >= 0


@pytest.mark.parametrize("query", [farm.farm_scatter_sample])
def test_scatter_sample_is_representative_of_complete_records(
    results, folders, query, data
):
    columns = ["seq", *FARM_MEASURES]
    eligible = drop_incomplete_rows(
        read_stored_table(folders[data], "farm_records"), columns
    )
    sampled_seqs = set(column_values(results(query, data), "seq"))
    assert len(sampled_seqs) == min(2000, len(eligible))
    expected = [
        select_columns(record, columns)
        for record in eligible
        if record["seq"] in sampled_seqs
    ]
    assert_same_rows(results(query, data), expected)
    for name in columns if sampled_seqs else []:
        population, sample = np.sort(column_values(eligible, name)), np.sort(
            column_values(expected, name)
        )
        cdfs = [
            np.searchsorted(s, population, "right") / len(s)
            for s in (population, sample)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.06


@pytest.mark.parametrize("query", [yields.farm_train_test_split])
def test_split_holds_out_a_fifth_overall_and_about_a_fifth_per_subgroup(
    results, folders, query, data
):
    records = sorted(
        read_stored_table(folders[data], "farm_records"),
        key=lambda record: record["seq"],
    )
    split_rows = sorted(results(query, data), key=lambda row: row["seq"])
    test_seqs = {row["seq"] for row in split_rows if row["split"] == "test"}
    assert column_values(split_rows, "seq") == column_values(records, "seq")
    assert set(column_values(split_rows, "split")) <= {"train", "test"}
    assert len(test_seqs) == brute_force.holdout_size(len(records))

    subgroups = np.array_split(records, 10)
    for name in FARM_CATEGORIES:
        subgroups += brute_force.group_rows(records, [name]).values()
    for subgroup in subgroups:
        test_count = len(test_seqs.intersection(column_values(subgroup, "seq")))
        assert abs(test_count - len(subgroup) / 5) <= 2.4 * math.sqrt(len(subgroup)) + 1
