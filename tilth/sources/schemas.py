"""Schemas and keys for the ingestion tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tilth.operators.upserts import latest_per_key
from tilth.records import (
    CLIMATE_LAYOUT,
    FARM_LAYOUT,
    FARM_KEY,
    LINE_POSITION_FIELDS,
    MESSAGE_POSITION_FIELDS,
    SENSOR_FIELDS,
    SOIL_LAYOUT,
    WRITE_ORDER_COLUMNS,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and, if it supports upserts, its conflict resolution rules.

    For each key, all values come from the row with the highest ``version``, except for ``sticky``
    columns, which retain the maximum value across all writes to that key.
    """

    fields: Mapping[str, str]
    key: Sequence[str] = ()
    version: Sequence[str] = ()
    sticky: Sequence[str] = ()

    def conform(self, df: DataFrame, optional: Iterable[str] = ()) -> DataFrame:
        """Select the table's columns, filling missing sticky and ``optional`` ones with null."""
        missing_columns = {*self.sticky, *optional} - set(df.columns)
        null_exprs = {
            name: f"CAST(NULL AS {self.fields[name]}) AS {name}"
            for name in missing_columns
        }
        return df.selectExpr(*(null_exprs.get(name, name) for name in self.fields))

    def fields_among(self, existing_df: DataFrame, location: str) -> dict[str, str]:
        """Return an existing table's fields after validating that they are a subset of the spec."""
        if unexpected := [
            column for column in existing_df.dtypes if column not in self.fields.items()
        ]:
            raise ValueError(
                f"{location} holds {unexpected}, which are not among {self.fields}"
            )
        return dict(existing_df.dtypes)

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key using the table's conflict resolution rules."""
        return latest_per_key(self.conform(df), self.key, self.version, self.sticky)


def make_line_table_spec(**fields: str) -> TableSpec:
    """Build a spec for a table with at most one row per feed line."""
    return TableSpec(
        {**LINE_POSITION_FIELDS, **fields},
        key=["msg_offset", "msg_partition", "line_no"],
    )


def make_message_table_spec(**fields: str) -> TableSpec:
    """Build a spec for a table with at most one row per feed message."""
    return TableSpec(
        {**MESSAGE_POSITION_FIELDS, **fields}, key=["msg_offset", "msg_partition"]
    )


SOIL_TABLE = TableSpec(
    {**LINE_POSITION_FIELDS, "id": "string", **SOIL_LAYOUT.fields}, key=["id"]
)
CLIMATE_TABLE = TableSpec(
    {**LINE_POSITION_FIELDS, "id": "string", **CLIMATE_LAYOUT.fields}, key=["id"]
)
SENSOR_TABLE = make_message_table_spec(**SENSOR_FIELDS)

# Streamed rows have a log position and preloaded rows have a ``seq``. Nulls sort first, so streamed
# rows overwrite preloaded ones; ``seq`` is retained to identify preloaded keys.
FARM_TABLE = TableSpec(
    {
        **FARM_LAYOUT.fields,
        "broker_time": "timestamp_ntz",
        **LINE_POSITION_FIELDS,
        "seq": "bigint",
    },
    key=FARM_KEY,
    version=[*WRITE_ORDER_COLUMNS, "seq"],
    sticky=["seq"],
)

INCOMPLETE_SOIL_LINES_TABLE = make_line_table_spec(
    line="string", null_fields="string", also_stored="boolean"
)
REJECTED_FARM_LINES_TABLE = make_line_table_spec(line="string", reason="string")
REJECTED_FARM_RECORDS_TABLE = TableSpec(
    {"seq": "bigint", **FARM_LAYOUT.fields}, key=["seq"]
)
REJECTED_SENSOR_MESSAGES_TABLE = make_message_table_spec(
    value="binary", reason="string"
)
