"""The farm report: profile, totals, rankings, distributions and correlations as tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tilth.jobs.farm_analysis import FarmAnalysis, read_farm_records
from tilth.operators.validation import has_shifted_fields
from tilth.records import YIELD_AND_INPUTS
from tilth.sources.reports import SectionWriter, make_table_writer, publish_report
from tilth.workspace import batch_job, run_in_parallel

AnalysisQuery = Callable[[FarmAnalysis], DataFrame]

# Each section is stored under its method's name. Those with the most scans start first.
SECTIONS = [
    FarmAnalysis.correlation_matrix,
    FarmAnalysis.season_histograms,
    FarmAnalysis.numeric_summary,
    FarmAnalysis.season_curves,
    FarmAnalysis.farms_by_crop,
    FarmAnalysis.histogram_curves,
    FarmAnalysis.diagonal_curves,
    FarmAnalysis.distinct_counts,
    FarmAnalysis.gaps_and_repeats,
    FarmAnalysis.measure_histograms,
    FarmAnalysis.pair_distribution,
    FarmAnalysis.extremes,
    FarmAnalysis.column_fill,
    FarmAnalysis.preview,
    FarmAnalysis.category_shares,
    FarmAnalysis.category_profile,
    FarmAnalysis.area_by_crop,
    FarmAnalysis.irrigation_totals,
    FarmAnalysis.pesticide_use,
    FarmAnalysis.fertilizer_use,
    FarmAnalysis.pesticide_ranking,
    FarmAnalysis.fertilizer_ranking,
]

# The small tables that people read are stored in order: categories by size and groups by name.
SECTION_SORT_COLUMNS = {
    FarmAnalysis.category_shares: ["column_name", "place"],
    FarmAnalysis.area_by_crop: ["crop_type"],
    FarmAnalysis.irrigation_totals: ["irrigation_type"],
    FarmAnalysis.pesticide_use: ["crop_type", "season"],
    FarmAnalysis.fertilizer_use: ["crop_type", "soil_type"],
}

_DIRECTION_LABEL_SQL = "if(direction = 'highest', 'most', 'least')"
_MEASURE_TOTALS_SQL = ", ".join(f"'{name}', {name}" for name in YIELD_AND_INPUTS)

# The sections that hold headline figures, with SQL for the headline's section, item, detail, value.
HEADLINE_EXPRESSIONS = {
    "category_shares": ["'records'", "column_name", "category", "double(records)"],
    "numeric_summary": ["'mean'", "measure", "''", "mean"],
    "area_by_crop": ["'area'", "crop_type", "''", "total_area_acres"],
    "irrigation_totals": [
        "'irrigation'",
        "irrigation_type",
        f"explode(map({_MEASURE_TOTALS_SQL}))",
    ],
    "pesticide_use": ["'pesticide'", "crop_type", "season", "total_pesticide_kg"],
    "fertilizer_ranking": [
        f"{_DIRECTION_LABEL_SQL} || '_fertilizer'",
        *("crop_type", "soil_type", "mean_fertilizer_tons"),
    ],
    "pesticide_ranking": [
        f"{_DIRECTION_LABEL_SQL} || '_pesticide'",
        *("crop_type", "season", "mean_pesticide_kg"),
    ],
}


def _select_queries(skip: Sequence[str]) -> list[AnalysisQuery]:
    names = [question.__name__ for question in SECTIONS]
    if unknown := set(skip) - set(names):
        raise ValueError(f"{sorted(unknown)} are not among the sections {names}")
    return [question for question in SECTIONS if question.__name__ not in skip]


def _build_section_writers(
    records: DataFrame, questions: Sequence[AnalysisQuery]
) -> dict[str, SectionWriter]:
    analysis = FarmAnalysis(records)
    analysis.share_scans(
        skip=[other.__name__ for other in SECTIONS if other not in questions]
    )

    def answer(question: AnalysisQuery) -> DataFrame:
        rows = question(analysis)
        return (
            rows.orderBy(*SECTION_SORT_COLUMNS[question])
            if question in SECTION_SORT_COLUMNS
            else rows
        )

    return {
        question.__name__: make_table_writer(answer, question) for question in questions
    }


@batch_job()
def write_farm_report(
    spark: SparkSession,
    table: str,
    output: str,
    skip: Sequence[str] = (),
    quarantine_shifted: bool = False,
) -> str:
    """Publish the whole analysis of a stored farm table, one Parquet table per section.

    ``skip`` names sections to leave out. With ``quarantine_shifted``, rows whose fields a decimal
    comma has shifted go to the section ``quarantine``, and the report covers all others.
    """
    questions = _select_queries(skip)
    records = read_farm_records(spark, table)
    set_aside = {}
    if quarantine_shifted:
        set_aside["quarantine"] = records.where(has_shifted_fields()).write.parquet
        records = records.where(~has_shifted_fields())
    return publish_report(
        spark, output, _build_section_writers(records, questions) | set_aside
    )


@batch_job()
def write_encoded_farms(spark: SparkSession, table: str, output: str) -> str:
    """Publish a stored farm table as numeric ``records``, beside the names of its ``features``."""
    records, features = FarmAnalysis(read_farm_records(spark, table)).encoded_table()
    sections = {"records": records.write.parquet, "features": features.write.parquet}
    return publish_report(spark, output, sections)


def read_headline_figures(spark: SparkSession, edition: str) -> DataFrame:
    """The main figures of a written report as ``section``, ``item``, ``detail`` and ``value``."""

    def figures(section: str) -> DataFrame:
        return spark.read.parquet(f"{edition}/{section}").selectExpr(
            *HEADLINE_EXPRESSIONS[section]
        )

    parts = run_in_parallel(
        spark, [partial(figures, section) for section in HEADLINE_EXPRESSIONS]
    )
    return reduce(DataFrame.union, parts).toDF("section", "item", "detail", "value")
