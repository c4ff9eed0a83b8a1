"""Helpers for building synthetic corpora and collecting results in the corpus operator tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns(
        {name: lit("clash") for name in [*column_names.split(), "row", "a.b"]}
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def random_words(count: int, seed: int) -> list[str]:
    """Generate random lowercase words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjkpqvwxz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(random_words(word_count, seed))
