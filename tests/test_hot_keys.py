"""Exercise the operators' large-table and hot-key code paths by forcing them on small inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.brute_force import assert_near_quantile, group_rows
from tests.support import assert_same_rows, make_df, get_query_plan, collect_rows
from tilth.operators import lookups, numbering, sampling, sketches
from tilth.operators.encoding import replace_with_codes
from tilth.operators.lookups import Lookup
from tilth.operators.numbering import (
    number_large_groups,
    number_mixed_groups,
    number_rows,
    running_totals,
)
from tilth.operators.sampling import sample_rows, train_test_split
from tilth.workspace import repartition_if_needed

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, settings):
    """Return shuffled rows, half sharing one key. Disable AQE coalescing to keep 8 partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (seq, rng.choice(["F7", f"F{rng.randrange(300)}"])) for seq in range(NUM_ROWS)
    ]
    rows[:30] = [(seq, rng.choice([None, ""])) for seq in range(30)]
    rng.shuffle(rows)
    return make_df(spark, rows, seq="bigint", farm="string").repartition(16)


def largest_task_fraction(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("number", [number_large_groups, number_mixed_groups])
def test_hot_key_row_numbering_is_distributed(skewed, monkeypatch, number):
    monkeypatch.setattr(numbering, "WINDOW_ROWS", 100)
    groups = group_rows(collect_rows(skewed.dropna().orderBy("seq")), ["farm"]).values()
    expected = [
        {**row, "row_no": row_number, "group_size": len(group)}
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    numbered_df = number(skewed, ["farm"], ["seq"])
    assert_same_rows(collect_rows(numbered_df), expected)
    assert largest_task_fraction(numbered_df) < 0.25


def test_global_row_numbering_is_distributed(skewed):
    numbered_df = number_rows(skewed, [desc("seq")])
    assert all(row.row_no == NUM_ROWS - row.seq for row in numbered_df.collect())
    assert largest_task_fraction(numbered_df) < 0.25


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    numbered_df = number_large_groups(skewed, ["farm"], ["seq"])
    before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.collect()) == before


@pytest.mark.parametrize("hot_key", ["F7", None])
def test_codes_too_large_to_broadcast_use_salted_join(skewed, monkeypatch, hot_key):
    skewed = skewed.replace({"F7": hot_key})
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(lookups, "SHARES_OF_A_TABLE", 200)
    rows = collect_rows(skewed)
    codes = {
        farm: code
        for code, farm in enumerate(sorted({r["farm"] for r in rows} - {None}))
    }
    encoded_df = replace_with_codes(skewed, "farm")
    assert "SortMergeJoin" in get_query_plan(encoded_df)
    assert_same_rows(
        collect_rows(encoded_df),
        [{**row, "farm": codes.get(row["farm"])} for row in rows],
    )
    assert largest_task_fraction(encoded_df) < 0.25


def test_salting_spreads_duplicate_rows_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    duplicates_df = skewed.where("farm = 'F7'").drop("seq")
    joined_df = Lookup(
        make_df(spark, [("F7", 1)], farm="string", code="int"), ["farm"]
    ).attach(duplicates_df)
    assert joined_df.collect() == [("F7", 1)] * duplicates_df.count()
    assert largest_task_fraction(joined_df) < 0.5


def test_hot_key_running_totals_span_range_partitions(skewed):
    df = skewed.dropna().withColumn("amount", col("seq") % 3)
    actual = (
        running_totals(df, ["farm"], ["seq"], ["amount"]).toPandas().sort_values("seq")
    )
    amounts = actual.groupby("farm").amount
    assert actual.amount_so_far.equals(amounts.cumsum())
    assert actual.amount_total.equals(amounts.transform("sum"))


def test_split_is_independent_of_partitioning_and_row_order(skewed):
    layouts = [skewed, skewed.orderBy("farm").coalesce(1)]
    first, second = (sorted(train_test_split(df, ["seq"]).collect()) for df in layouts)
    assert (
        first == second != sorted(train_test_split(skewed, ["seq"], seed=1).collect())
    )


@pytest.mark.parametrize("size", [1, 500, NUM_ROWS + 1])
def test_many_partition_sampling_matches_single_scan(skewed, monkeypatch, size):
    single_scan_sample = sorted(sample_rows(skewed, ["seq"], size).collect())
    monkeypatch.setattr(sampling, "MAX_SAMPLE_CANDIDATES", 0)
    assert sorted(sample_rows(skewed, ["seq"], size).collect()) == single_scan_sample
    assert len(single_scan_sample) == min(size, NUM_ROWS)


def test_sketches_stay_accurate_when_merged_in_groups(spark, monkeypatch):
    count = 300_000
    df = spark.range(count, numPartitions=10)
    baseline = sketches.estimate_distinct_counts(df).first().distinct_estimate
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    actual = sketches.estimate_distinct_counts(df.union(df)).first()
    assert actual == ("id", 2 * count, baseline) and baseline == pytest.approx(
        count, rel=0.03
    )
    (median,) = sketches.estimated_quantiles(df, "id", [0.5])
    assert_near_quantile(median, range(count), 0.5, 0.001)


def test_repartitions_only_when_scan_leaves_cores_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert repartition_if_needed(partitioned_df) is partitioned_df
    assert (
        2
        * repartition_if_needed(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        >= cores
    )
