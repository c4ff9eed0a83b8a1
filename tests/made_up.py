"""Generators for small edge-case test tables. All values, including corrupted text, are synthetic."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import START_TIME, append_parquet_file, make_message
from tilth.records import LONGITUDE_BANDS
from tilth.sources.datasets import TABLE_FIELDS

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Names that differ only in case, whitespace or Unicode normalisation form, that sort differently
# in UTF-16, or that would break a SQL statement or a column name.
EDGE_CASE_NAMES = [
    "",
    "wheat",
    "Wheat ",
    "Maïs",
    "Maïs",
    "Ｗ",
    "\U0001f33e",
    "o'ats\\",
    "`n.d.`",
    "${env:HOME}",
    "__THIS__",
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "-inf",
        "12 kg",
        "1.5d",
        "2f",
        "0x1p3",
        "1_0",
        "١",
    ],
    *[
        "1e2",
        "1e999",
        "-0",
        "-0.5",
        ".5",
        "7.",
        ".",
        "+42",
        " 8 ",
        "9\r",
        "\t3",
        "12.7",
        "-4",
    ],
    *["2147483647", "2147483648", "0.99999999999999999999", "﻿5", '"6"', "1.2.3"],
]
EDGE_CASE_JSON = [
    b"",
    b"[]",
    b"null",
    b"ping",
    b'{"timestamp": "2024-03-10 01:00:00", "note": "\xff"}',
    b'{"timestamp": "2024-03-10 01:00:00", "temperature": 2',
    b'{"timestamp": "2024-03-10 01:00:00"} trailing',
    b'{"timestamp": "2024-03-10 01:00:00"}]',
    b'{"timestamp": "2024-03-10 01:00:00"}{}',
    b'{"timestamp": "2024-03-10 01:00:00"},{"_seal": "0"}]',
    b'[{"timestamp": "2024-03-10 01:00:00"}]',
    b"{'timestamp': '2024-03-10 01:00:00'}",
    b'{"timestamp": "2024-03-10 01:00:00", "temperature": NaN}',
    b'{"timestamp": "2024-03-10 01:00:00", "temperature": 01}',
    b'{"timestamp": "2024-03-10 01:00:00", "temperature": "\\q", "air_quality": 4}',
    b'{"timestamp": "2024-03-10 01:00:00",}',
    b'{"Timestamp": "2024-03-10 01:00:00"}',
    b'{"timestamp": "2024-02-30 01:00:00"}',
    b'{"timestamp": "2024-03-10 24:00:00"}',
    b'{"timestamp": "2024-03-10T01:00:00"}',
    b'{"timestamp": "2024-03-10 01:00:00\\n"}',
    b'{"timestamp": "0000-01-01 00:00:00"}',
    b'{"timestamp": "2024-03-10 01:00:00", "timestamp": 17}',
    b'{"timestamp": "1582-10-10 01:00:00", "temperature": 1}',
    b' {"timestamp": "2024-03-10 02:30:00", "temperature": 1, "temperature": 2.5e1}\n',
    b'{"timestamp": "2024-03-10 02:30:00", "temperature": 1, "temperature": "12"}',
    b'{"timestamp": "2024-03-10 02:30:00", "temperature": 1e999, "humidity_soil": true}',
    b'{"timestamp": "2024-03-10 02:30:00", "temperature": [1], "air_quality": 5}',
    b'{"timestamp": "2024-03-10 02:30:00", "air_quality": 123456789012345678901}',
    b'{"timestamp": "2024-03-10 02:30:00", "temperature": {"a": 1, "a": 2}, "air_quality": 3}',
    b'{"timestamp": "2024-03-10 02:30:00", "more": {"temperature": 9}, "Temperature": 8}',
    b'{"timestamp": "2024-03-10 02:30:00", "t\\u0065mperature": -0.0}',
]


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_measure(rng, value):
    return _maybe_edge_case(
        rng, round(value, 2), [*NON_FINITE_VALUES, 0.0, -0.0, -1.0], 0.04
    )


def _add_duplicates(rng, rows):
    """Duplicate some rows, one heavily to create skew, then shuffle and prepend a ``seq`` to each."""
    rows = [*rows, *rng.sample(rows, len(rows) // 10), *[rows[0]] * (len(rows) // 4)]
    rng.shuffle(rows)
    return [(3 * i - 7, *row) for i, row in enumerate(rows)]


def _make_farm_record(rng):
    crop = _maybe_edge_case(
        rng,
        rng.choice(["Wheat", "Wheat", "Rice"]),
        [None, "Fallow", *EDGE_CASE_NAMES],
        0.3,
    )
    area = rng.uniform(1, 90)
    fertilizer = rng.choice([0.1, 0.2, 0.3, 4.0])
    measures = [
        area,
        fertilizer,
        rng.expovariate(1),
        area / 3 + fertilizer,
        rng.uniform(0, 9e4),
    ]
    area, fertilizer, pesticide, crop_yield, water = (
        None if crop == "Fallow" else _make_measure(rng, value) for value in measures
    )
    farm_id = _maybe_edge_case(
        rng, rng.choice(["F7", f"F{rng.randrange(40)}"]), [None, "f2", "F3\r", "F", ""]
    )
    # Rice, and only rice, always uses flood irrigation, so the two indicator variables are collinear.
    irrigation = (
        "Flood"
        if crop == "Rice"
        else rng.choice(["Drip", "Rain-fed", "Drip", "", None])
    )
    soil = _maybe_edge_case(
        rng, rng.choice(["Clay", "Sandy"]), [None, *EDGE_CASE_NAMES[:3]]
    )
    season = _maybe_edge_case(
        rng, rng.choice(["Kharif", "Rabi"]), [None, "rabi", ""], 0.05
    )
    return (
        farm_id,
        crop,
        area,
        irrigation,
        fertilizer,
        pesticide,
        crop_yield,
        soil,
        season,
        water,
    )


def _make_soil_record(rng):
    crop_index = rng.randrange(4)
    crop = ["tea", "bean, runner", "flax", ' o;a"t '][crop_index]
    label = _maybe_edge_case(rng, crop, [None, *EDGE_CASE_NAMES], 0.05)
    nutrients = [
        _maybe_edge_case(
            rng, 30 * crop_index + rng.randrange(12), [None, -1, 900], 0.03
        )
        for _ in "npk"
    ]
    return (
        *nutrients,
        *(_make_measure(rng, rng.gauss(20 + 5 * crop_index, 2)) for _ in range(4)),
        label,
    )


def _make_climate_record(rng):
    if rng.random() < 0.05:
        return None, None, rng.choice([None, "LAT"]), *[None] * len(LONGITUDE_BANDS)
    base_temperature = rng.randrange(5)
    bands = [
        _make_measure(rng, float(base_temperature + rng.randrange(3)))
        for _ in LONGITUDE_BANDS[3:]
    ]
    # One band is all null, one is constant, and one is constant only where the next band is non-null.
    partly_constant = 0.1 if bands[0] is not None else 0.7
    month = rng.choice([1, 2, 12, 13, None])
    lat = rng.choice(["5N", "5n", "20S", None])
    return (
        rng.choice([1990, 1991, 1992]),
        month,
        lat,
        None,
        0.1,
        partly_constant,
        *bands,
    )


def _make_sensor_record(rng):
    timestamp = _maybe_edge_case(
        rng, START_TIME + timedelta(seconds=rng.uniform(0, 5 * 3600)), [None]
    )
    readings = [
        _maybe_edge_case(
            rng, rng.uniform(-5, 90), [*NON_FINITE_VALUES, 0.125, 0.375, 1e22]
        )
        for _ in "tha"
    ]
    return timestamp, *readings


def _make_delimited_line(rng, values, separator):
    def format_field(value):
        if isinstance(value, str):
            return value
        text = "" if value is None else str(value)
        text = (
            text.replace(".", ",") if separator == ";" and rng.random() < 0.7 else text
        )
        return _maybe_edge_case(rng, text, EDGE_CASE_NUMBERS, 0.03)

    fields = [format_field(value) for value in values]
    fields = _maybe_edge_case(
        rng, fields, [[], fields[:2], fields[:-1], [*fields, ""], [*fields, "extra"]]
    )
    return separator.join(fields)


def _make_file_line(rng):
    *measures, label = _make_soil_record(rng)
    quoted = '"' + (label or "").replace('"', '""') + '"'
    label = _maybe_edge_case(
        rng, quoted, ["None", " n/a", "tea ", '"tea" leaf', '"open', 'te"a', '"a\rb"']
    )
    return _maybe_edge_case(
        rng,
        _make_delimited_line(rng, [*measures, rng.choice(["", "  "]) + label], ";"),
        ["  "],
        0.01,
    )


def _make_message_log(rng, values):
    """Build messages with offset gaps, tied and out-of-order broker times, duplicates and a null payload."""
    values = [
        *values,
        *rng.sample(values, 5),
        None,
        b"",
        b"F1,ma\xefs\xed\xa0\x80;\xf0\x9f\n",
    ]
    rng.shuffle(values)
    offsets = {0: 0, 1: 5_000_000_000, 2: 60}
    messages = []
    for value in values:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 64, 3_000_000])
        messages.append(
            make_message(offsets[partition], value, partition, rng.randrange(30))
        )
    return messages


def _make_feed(rng, make_record, separator, num_messages):
    def make_payload():
        lines = [
            _make_delimited_line(rng, make_record(rng), separator)
            for _ in range(rng.randrange(1, 12))
        ]
        line_ending = _maybe_edge_case(rng, "\n", ["\r\n"])
        return line_ending.join(lines + rng.choice([[], [], [""], lines[:1]]))

    return _make_message_log(rng, [make_payload() for _ in range(num_messages)])


def _make_sensor_message(rng):
    timestamp, *readings = _make_sensor_record(rng)
    fields = dict(zip(["temperature", "humidity_soil", "air_quality"], readings))
    return json.dumps(
        {"timestamp": timestamp and timestamp.strftime("%Y-%m-%d %H:%M:%S"), **fields}
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    climate = _add_duplicates(rng, [_make_climate_record(rng) for _ in range(120)])
    lines = [_make_file_line(rng) for _ in range(600)]
    lines += lines[:40]
    return {
        "farm_records": _add_duplicates(
            rng, [_make_farm_record(rng) for _ in range(400)]
        ),
        "soil_samples": _add_duplicates(
            rng, [_make_soil_record(rng) for _ in range(600)]
        ),
        "plot_samples": _add_duplicates(
            rng, [_make_soil_record(rng)[:-1] for _ in range(60)]
        ),
        "soil_file_lines": [
            (i, f"{i % 3}.csv", i // 3, line) for i, line in enumerate(lines)
        ],
        "climate_history": [(f"id-{seq}", *row) for seq, *row in climate],
        "sensor_readings": _add_duplicates(
            rng, [_make_sensor_record(rng) for _ in range(80)]
        ),
        "soil_messages": _make_feed(
            rng,
            lambda r: _maybe_edge_case(
                r, _make_soil_record, [_make_climate_record], 0.02
            )(r),
            ";",
            130,
        ),
        "farm_messages": _make_feed(rng, _make_farm_record, ",", 80),
        "climate_messages": _make_feed(
            rng,
            lambda r: _maybe_edge_case(
                r, _make_climate_record, [_make_soil_record], 0.05
            )(r),
            ";",
            30,
        ),
        "sensor_messages": _make_message_log(
            rng, [*EDGE_CASE_JSON, *(_make_sensor_message(rng) for _ in range(200))]
        ),
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write each edge-case table as a directory of three Parquet files."""
    for table, rows in make_edge_case_tables(seed).items():
        for file_index in range(3):
            append_parquet_file(
                folder / f"{table}.parquet", TABLE_FIELDS[table], rows[file_index::3]
            )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for table, fields in TABLE_FIELDS.items():
        append_parquet_file(folder / f"{table}.parquet", fields, [])
    return str(folder)


def write_constant_tables(folder: Path, num_copies: int = 7) -> str:
    """Write tables that each repeat one complete record, so every measure has zero variance."""
    soil = (1, 2, 3, 0.1, 0.2, 0.3, 0.7, "tea")
    farm = ("F1", "Rice", 0.1, "Drip", 0.2, 0.3, 0.7, "Clay", "Rabi", 1.1)
    climate = (1990, 1, "5N", *[0.1] * len(LONGITUDE_BANDS))
    soil_line = ";".join(map(str, soil))
    payloads = {
        "soil_messages": soil_line,
        "farm_messages": ",".join(map(str, farm)),
        "climate_messages": ";".join(map(str, climate)),
        "sensor_messages": json.dumps(
            {"timestamp": str(START_TIME), "temperature": 0.1}
        ),
    }
    for i in range(num_copies):
        rows = {
            "farm_records": (i, *farm),
            "soil_samples": (i, *soil),
            "plot_samples": (i, *soil[:-1]),
            "soil_file_lines": (i, "a.csv", i + 1, soil_line),
            "climate_history": (f"id-{i}", *climate),
            "sensor_readings": (i, START_TIME, 0.1, 0.2, 0.3),
            **{table: make_message(i, payload) for table, payload in payloads.items()},
        }
        for table, row in rows.items():
            append_parquet_file(folder / f"{table}.parquet", TABLE_FIELDS[table], [row])
    return str(folder)
