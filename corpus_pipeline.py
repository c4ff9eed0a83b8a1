"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, sanitise, encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All but the last
return only the columns of ``documents``. Every stage returns an empty result for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tilth.llm.corpus import DOCUMENT_COLUMNS, read_table
from tilth.llm.decontamination import flag_contamination
from tilth.llm.line_quality import evaluate_quality
from tilth.llm.near_duplicates import drop_near_duplicates
from tilth.llm.pieces import encode_pieces
from tilth.llm.sanitisation import sanitise
from tilth.session import build_session
from tilth.workspace import batch_job, materialize, stored


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text``, update ``n_chars`` for changed rows, and select the document columns."""
    unchanged = col(new_text_col).eqNullSafe(col("text"))
    length = when(unchanged, col("n_chars")).otherwise(F.length(new_text_col))
    return docs.withColumns({"text": col(new_text_col), "n_chars": length}).select(
        DOCUMENT_COLUMNS
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines; drop null, empty, short, repetitive and mostly boilerplate texts."""
    return _replace_text(
        evaluate_quality(docs.select(DOCUMENT_COLUMNS)).where("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap in five-word shingles).

    Texts with no words are all kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text leaks a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept, and null texts remain null."""
    return _replace_text(sanitise(docs.select(DOCUMENT_COLUMNS)), "sanitised_text")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the n-best segmentations, verified by decoding. Null and empty texts yield no pieces."""
    return encode_pieces(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is written as Parquet to the shared directory; only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


@batch_job()
def main() -> None:
    """Run the pipeline on a data folder and store its tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
