"""Permutation importance: the drop in classifier accuracy when one feature is shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tilth.functions.sql import text_literal
from tilth.ml.crops import PREDICTED_LABEL, CropModel
from tilth.operators.numbering import number_rows
from tilth.operators.profile import aggregate_per_column
from tilth.operators.sampling import SEED, sampling_hash
from tilth.records import SOIL_MEASURES
from tilth.workspace import pin, repartition_if_needed


def build_permuted_samples(samples: DataFrame) -> DataFrame:
    """Return each sample unchanged, plus one copy per feature with that feature ``shuffled``.

    Numbering the samples in two seeded orders and joining on the row number gives a random
    permutation without any single task having to hold it in memory.
    """
    original, permuted = (
        number_rows(samples, [sampling_hash(["seq"], SEED + offset)])
        for offset in (1, 2)
    )
    paired = original.join(
        permuted.select("row_no", struct(*SOIL_MEASURES).alias("donor")), "row_no"
    )
    variants = [
        struct(
            lit(shuffled_col).alias("shuffled"),
            *(
                col(f"donor.{name}" if name == shuffled_col else name)
                for name in SOIL_MEASURES
            ),
        )
        for shuffled_col in ("", *SOIL_MEASURES)
    ]
    return repartition_if_needed(pin(paired)).select(
        "seq", "label", inline(array(*variants))
    )


def compute_permutation_importance(
    model: CropModel, test_samples: DataFrame
) -> DataFrame:
    """Count ``correct`` test predictions before and after shuffling each ``measure``.

    ``importance`` is the resulting drop in accuracy. An untrained model produces no rows.
    """

    def build_correct_count_sql(shuffled_col: str) -> str:
        return f"count_if(shuffled = {text_literal(shuffled_col)} AND label = {PREDICTED_LABEL})"

    common_aggs = {
        "train_rows": f"{model.scaler.rows}L",
        "test_rows": "count_if(shuffled = '')",
        "correct": build_correct_count_sql(""),
    }
    feature_aggs = {
        name: {**common_aggs, "shuffled_correct": build_correct_count_sql(name)}
        for name in SOIL_MEASURES
    }
    counts = aggregate_per_column(
        model.predict(build_permuted_samples(test_samples)), "measure", feature_aggs
    )
    importance = expr("(correct - shuffled_correct) / test_rows")
    return counts.where("train_rows > 0").withColumn("importance", importance)
