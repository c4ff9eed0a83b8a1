"""Test encoding, correlations, reporting and models with a high-cardinality soil type column."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.support import append_parquet_file, column_values, read_stored_table
from tilth.jobs.farm_report import write_encoded_farms, write_farm_report
from tilth.ml.trees import Boosting, Forest
from tilth.ml.yields import LeastSquares, predict_yields, prepare_yield_data
from tilth.records import YIELD_COLUMN
from tilth.sources.datasets import TABLE_FIELDS, load, get_table_path

SOIL_TYPES = [f"soil {number:04}" for number in range(4200)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(1)
    rows = []
    path = tmp_path_factory.mktemp("soils")
    for seq, soil in enumerate(SOIL_TYPES + rng.choices(SOIL_TYPES[:50], k=1000)):
        crop = rng.choice(["Rice", "Tea"])
        area = rng.uniform(1, 50)
        measures = (
            rng.random(),
            rng.random(),
            area * (1 + (crop == "Tea")) + rng.random(),
        )
        rows.append(
            (
                seq,
                f"F{seq % 7}",
                crop,
                area,
                "Drip",
                *measures,
                soil,
                "Rabi",
                rng.random(),
            )
        )
    append_parquet_file(
        path / "farm_records.parquet", TABLE_FIELDS["farm_records"], rows
    )
    return str(path)


def test_one_hot_encoding_drops_first_category_and_names_the_rest(
    spark, folder, tmp_path
):
    version_dir = write_encoded_farms(
        spark, get_table_path(folder, "farm_records"), str(tmp_path)
    )
    indicators_df = spark.read.parquet(f"{version_dir}/records").selectExpr(
        "seq", "size(soil_type_flags)", "array_position(soil_type_flags, 1)"
    )
    records = read_stored_table(folder, "farm_records")
    expected = [
        (row["seq"], len(SOIL_TYPES) - 1, int(row["soil_type"][-4:])) for row in records
    ]
    assert sorted(indicators_df.collect()) == expected
    names = [
        row.name
        for row in spark.read.parquet(f"{version_dir}/features")
        .orderBy("place")
        .collect()
    ]
    assert names[5:] == [
        "farm_id",
        "crop_type_Tea",
        *(f"soil_type_{soil}" for soil in SOIL_TYPES[1:]),
    ]


def test_report_contains_full_correlation_matrix(spark, folder, tmp_path):
    version_dir = write_farm_report(
        spark, get_table_path(folder, "farm_records"), str(tmp_path)
    )
    matrix = spark.read.parquet(f"{version_dir}/correlation_matrix")
    assert matrix.count() == (len(SOIL_TYPES) + 6) ** 2

    records = read_stored_table(folder, "farm_records")
    soils = np.array(column_values(records, "soil_type"))
    columns = {
        f"soil_type_{SOIL_TYPES[idx]}": soils == SOIL_TYPES[idx]
        for idx in (1, 30, 4199)
    }
    columns[YIELD_COLUMN] = column_values(records, YIELD_COLUMN)
    submatrix = matrix.where(
        matrix.x_column.isin(*columns) & matrix.y_column.isin(*columns)
    )
    actual = [row.r for row in submatrix.orderBy("x_column", "y_column").collect()]
    np.testing.assert_allclose(
        actual, np.corrcoef(list(columns.values())).ravel(), atol=1e-12
    )


def test_models_train_on_all_one_hot_features(spark, folder):
    data = prepare_yield_data(load(spark, folder, "farm_records"))
    learners = {
        "linear": LeastSquares(),
        "forest": Forest(3, 3),
        "boosted": Boosting(0.3, 2, 3),
    }
    models = data.fit(learners)
    assert {models[name].ensemble.numFeatures for name in ("forest", "boosted")} == {
        len(SOIL_TYPES) + 5
    }

    train = predict_yields(models, data.train).toPandas()
    assert len(train) == 5200 - brute_force.holdout_size(5200)
    assert all(
        ((train[name] - train[YIELD_COLUMN]) ** 2).mean()
        < train[YIELD_COLUMN].var() / 4
        for name in models
    )
    # The residuals of least squares are orthogonal to every feature.
    residuals = train[YIELD_COLUMN] - train.linear
    assert residuals.groupby(train.soil_type).sum().abs().max() < 1e-6
    assert abs(residuals @ train.farm_area_acres) < 1e-5
