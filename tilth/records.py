"""Record schemas for the four feeds, with fields in wire order."""

from collections.abc import Mapping
from dataclasses import dataclass


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class RecordLayout:
    """The separator and positional schema of a delimited record."""

    separator: str
    fields: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return list(self.fields)


SOIL_LAYOUT = RecordLayout(
    ";",
    {
        "n": "int",
        "p": "int",
        "k": "int",
        "temperature": "double",
        "humidity": "double",
        "ph": "double",
        "rainfall": "double",
        "label": "string",
    },
)
NUTRIENTS = ["n", "p", "k"]
SOIL_MEASURES = [name for name in SOIL_LAYOUT.names if name != "label"]

FARM_LAYOUT = RecordLayout(
    ",",
    {
        "farm_id": "string",
        "crop_type": "string",
        "farm_area_acres": "double",
        "irrigation_type": "string",
        "fertilizer_used_tons": "double",
        "pesticide_used_kg": "double",
        "yield_tons": "double",
        "soil_type": "string",
        "season": "string",
        "water_usage_cubic_meters": "double",
    },
)
FARM_KEY = ["farm_id", "crop_type", "season"]
FARM_CATEGORIES = ["crop_type", "irrigation_type", "soil_type", "season"]
FARM_MEASURES = [
    name for name, data_type in FARM_LAYOUT.fields.items() if data_type == "double"
]
YIELD_COLUMN = "yield_tons"
YIELD_AND_INPUTS = [
    YIELD_COLUMN,
    "fertilizer_used_tons",
    "pesticide_used_kg",
    "water_usage_cubic_meters",
]

# Five-degree longitude bands: from 180 to 145 degrees west, then from 140 to 180 degrees east.
LONGITUDE_BANDS = [
    *(f"lon_{degree}_{degree + 5}w" for degree in range(175, 140, -5)),
    *(f"lon_{degree}_{degree + 5}e" for degree in range(140, 180, 5)),
]
CLIMATE_LAYOUT = RecordLayout(
    ";",
    {
        "year": "int",
        "month": "int",
        "lat": "string",
        **dict.fromkeys(LONGITUDE_BANDS, "double"),
    },
)

SENSOR_MEASURES = ["temperature", "humidity_soil", "air_quality"]
SENSOR_FIELDS = {"ts": "timestamp_ntz", **dict.fromkeys(SENSOR_MEASURES, "double")}

# The position of a message in its topic's log, and of a line within that message.
MESSAGE_POSITION_FIELDS = {"msg_partition": "bigint", "msg_offset": "bigint"}
LINE_POSITION_FIELDS = {**MESSAGE_POSITION_FIELDS, "line_no": "int"}
MESSAGE_FIELDS = {
    **MESSAGE_POSITION_FIELDS,
    "topic": "string",
    "broker_time": "timestamp_ntz",
    "value": "binary",
}

# Sort order for last-write-wins upserts of lines with the same key.
WRITE_ORDER_COLUMNS = ["broker_time", *LINE_POSITION_FIELDS]
