"""Tests for physical plans: scans, shuffles, Python execution and generated code size."""

import re

import pytest

from tests.support import get_query_plan
from tilth.operators import quantiles
from tilth.operators.outliers import Fence, is_within_fences
from tilth.operators.parsing import parse_messages, with_row_id
from tilth.operators.validation import filter_accepted_farm_lines
from tilth.plans import climate, farm, soil, yields
from tilth.records import CLIMATE_LAYOUT, FARM_LAYOUT, SOIL_LAYOUT
from tilth.sources.datasets import load

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

SHUFFLE_COUNTS = {
    farm.farm_first_rows: 0,
    farm.farm_scatter_sample: 0,
    yields.farm_train_test_split: 0,
    yields.farm_encoded_table: 0,
    farm.farm_table_info: 1,
    farm.farm_extremes: 1,
    farm.totals_by_irrigation: 1,
    soil.soil_drop_duplicates: 1,
    climate.climate_monthly_means: 1,
    climate.climate_yearly_extremes: 1,
    farm.farm_category_shares: 2,
    farm.farm_distinct_counts: 2,
    farm.farm_distinct_counts_approx: 2,
    farm.farm_quartiles_approx: 2,
    farm.farm_histograms: 2,
    farm.farm_pair_distribution: 2,
    farm.fertilizer_soil_ranking: 2,
}


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (Scan \w+|\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, folders, query
):
    operators = parse_plan_operators(get_query_plan(query(spark, folders["sample"])))
    assert operators.count("Scan parquet") == 1
    assert operators.count("Exchange") == SHUFFLE_COUNTS[query]
    assert not [
        op for op in operators if re.search("Python|Arrow|Cartesian|NestedLoop", op)
    ]
    for previous_op, op in zip(operators, operators[1:]):
        assert op != "Exchange" or previous_op.endswith("Aggregate")


def test_scan_prunes_unused_columns(spark, folders):
    plan = get_query_plan(farm.area_by_crop(spark, folders["sample"]))
    assert "ReadSchema: struct<crop_type:string,farm_area_acres:double>" in plan
    assert "PushedFilters: [IsNotNull(crop_type)]" in plan


def test_outlier_filters_are_pushed_down(spark, folders):
    fences = [Fence("n", 10, 20, -5, 35.5), Fence("ph", 6, 7, 4.5, 8.5)]
    plan = get_query_plan(
        load(spark, folders["sample"], "soil_samples").where(is_within_fences(fences))
    )
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "LessThanOrEqual(n,35)" in pushed_filters
        and "GreaterThanOrEqual(ph,4.5)" in pushed_filters
    )


def test_filter_does_not_duplicate_parse_expression(spark, folders):
    parsed_df = parse_messages(
        load(spark, folders["sample"], "farm_messages"), FARM_LAYOUT
    )
    assert (
        get_query_plan(filter_accepted_farm_lines(parsed_df)).count("split(line") == 1
    )


@pytest.mark.parametrize("layout", [SOIL_LAYOUT, FARM_LAYOUT, CLIMATE_LAYOUT])
def test_parser_codegen_stays_below_jit_limit(spark, folders, layout, capsys):
    messages_df = load(spark, folders["sample"], "soil_messages")
    with_row_id(parse_messages(messages_df, layout)).explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # Leave headroom for the code that a streaming source and sink add to the same method.
    assert int(max_method_size) < 0.75 * MAX_JIT_METHOD_BYTES


def test_multi_column_quantile_codegen_stays_below_jit_limit(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    count_cells = quantiles._count_cells

    def count_cells_and_explain(*args):
        cells_df = count_cells(*args)
        cells_df.explain("codegen")
        return cells_df

    monkeypatch.setattr(quantiles, "_count_cells", count_cells_and_explain)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 1)
    df = spark.range(10_001).selectExpr(
        *(f"id + {i}0000 AS x{i}" for i in range(1, 10))
    )
    ranked = quantiles.rank_columns(df, df.columns, [0, 0.25, 0.5, 0.75, 1])
    assert [ranked[name].quantile(0.25) for name in df.columns] == [
        *range(12_500, 10**5, 10**4)
    ]
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
