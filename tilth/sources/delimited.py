"""Readers and writers for delimited text files with a header row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tilth.functions.sql import quoted
from tilth.functions.text import null_if_missing
from tilth.records import to_ddl

ARCHIVED_LINE_FIELDS = {"file_name": "string", "line_no": "bigint", "line": "string"}

_INFERRED_TYPES = ["bigint", "double", "string"]

# This separator never occurs in a line, so the CSV reader skips headers without splitting lines.
_NO_SEPARATOR = "\x1f\n\x1f"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw lines from delimited files as ``file_name`` and ``line``, skipping headers.

    ``location`` points to text files or, if it ends in ``.parquet``, to an archive of them with
    one row per line. Large files are read in parallel either way.
    """
    if location.rstrip("/").endswith(".parquet"):
        archive_df = spark.read.schema(to_ddl(ARCHIVED_LINE_FIELDS)).parquet(location)
        return archive_df.where("line_no > 0").select("file_name", "line")
    lines_df = spark.read.csv(
        location, "line string", sep=_NO_SEPARATOR, quote="", header=True
    )
    return lines_df.select("_metadata.file_name", "line")


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited files, trimming leading spaces and converting missing-value tokens to null.

    ``fields`` gives column names and types by position. If omitted, names come from the header
    and each type is inferred as the narrowest of bigint, double and string that fits all values.
    """
    string_schema = fields and to_ddl(dict.fromkeys(fields, "string"))
    raw_df = spark.read.csv(
        path,
        string_schema,
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=True,
    )
    columns = {name: null_if_missing(col(quoted(name))) for name in raw_df.columns}
    if fields is None:
        type_indices = raw_df.agg(
            *(F.max(_infer_type_index(column)) for column in columns.values())
        ).first()
        fields = {
            name: _INFERRED_TYPES[i or 0] for name, i in zip(columns, type_indices)
        }
    return raw_df.select(
        *(columns[name].try_cast(dtype).alias(name) for name, dtype in fields.items())
    )


def _infer_type_index(column: Column) -> Column:
    """Return the index of the first type in ``_INFERRED_TYPES`` that each value can be cast to."""
    candidates = [
        when(column.try_cast(dtype).isNotNull(), i)
        for i, dtype in enumerate(_INFERRED_TYPES)
    ]
    return coalesce(*candidates)


def write_export(rows: DataFrame, path: str, separator: str = ";") -> None:
    """Write CSV with a header, quoting all fields to preserve whitespace and special characters."""
    rows.write.csv(
        path,
        sep=separator,
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, path: str, fields: Mapping[str, str], separator: str = ";"
) -> DataFrame:
    """Read the output of ``write_export``. Empty strings are read as null."""
    return spark.read.csv(
        path,
        to_ddl(fields),
        sep=separator,
        header=True,
        escape='"',
        lineSep="\n",
        multiLine=True,
    )
