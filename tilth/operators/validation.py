"""Validation rules and rejection reasons for parsed feed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tilth.functions.text import split_fields
from tilth.operators.cleaning import drop_incomplete, normalise_decimal_commas
from tilth.records import CLIMATE_LAYOUT, FARM_KEY, SOIL_LAYOUT

# A farm id is a capital F followed by digits. "$" would allow a trailing carriage return.
FARM_ID_PATTERN = r"\AF[0-9]+\z"


def is_valid_soil() -> Column:
    """Check that nitrogen is a non-negative number, which excludes headers and blank lines."""
    return coalesce(col("n") >= 0, lit(False))


def parse_complete_soil_samples(lines_df: DataFrame) -> DataFrame:
    """Select the eight fields of valid, complete soil lines, replacing label commas with dots."""
    samples_df = lines_df.where(is_valid_soil()).select(*SOIL_LAYOUT.names)
    return normalise_decimal_commas(drop_incomplete(samples_df))


def has_valid_farm_id() -> Column:
    """Check that the entire first field is a farm id, which excludes headers and blank lines."""
    return col("farm_id").rlike(FARM_ID_PATTERN)


def has_farm_key() -> Column:
    """Check that all key fields are non-null. Empty strings are allowed."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FARM_KEY))


def is_accepted_farm_line() -> Column:
    """Check that the line has a valid farm id and a complete key."""
    return has_valid_farm_id() & has_farm_key()


def filter_accepted_farm_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed farm lines that are valid for storage."""
    return lines_df.where(is_accepted_farm_line())


def has_shifted_fields() -> Column:
    """Detect a numeric irrigation type, as when a decimal comma in the area shifts the fields."""
    return col("irrigation_type").rlike(r"\A[0-9]+(?:\.[0-9]+)?\z").eqNullSafe(True)


def check_farm_lines(lines_df: DataFrame) -> DataFrame:
    """Set ``reason`` to "bad_id" or "null_key" on invalid parsed farm lines."""
    reason = when(~has_valid_farm_id(), "bad_id").when(~has_farm_key(), "null_key")
    return _with_rejection_reason(lines_df, reason, raw="line")


def check_sensor_messages(messages_df: DataFrame) -> DataFrame:
    """Set ``reason`` to "not_an_object" or "bad_timestamp" on invalid parsed messages."""
    reason = when(~col("is_object"), "not_an_object").when(
        isnull("ts"), "bad_timestamp"
    )
    return _with_rejection_reason(messages_df, reason, raw="value")


def _with_rejection_reason(df: DataFrame, reason: Column, raw: str) -> DataFrame:
    """Add ``reason``, keeping ``raw`` only on rejected rows to halve the cached batch size."""
    checked = df.withColumn("reason", reason)
    return checked.withColumn(raw, when(isnotnull("reason"), col(raw)))


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``reason`` is null)."""
    return checked.where("reason IS NULL")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation (``reason`` is set)."""
    return checked.where("reason IS NOT NULL")


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing those columns in ``null_fields``."""
    null_fields = concat_ws(",", *(when(isnull(name), name) for name in columns))
    return df.withColumn("null_fields", null_fields).where("null_fields != ''")


def classify_line_feed() -> Column:
    """Classify a line from a shared topic as "climate", "soil" or "unknown".

    Uses the field count, because the soil validation rule would mistake a climate line's year
    for nitrogen.
    """
    num_fields = size(split_fields("line", SOIL_LAYOUT.separator))
    is_climate = num_fields >= len(CLIMATE_LAYOUT.fields)
    is_soil = num_fields >= len(SOIL_LAYOUT.fields)
    return when(is_climate, "climate").when(is_soil, "soil").otherwise("unknown")
