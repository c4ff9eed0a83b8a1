"""Row-by-row Python reference implementations of the jobs, used to compute expected results."""

import csv
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import filterfalse

import numpy as np

from tests.support import column_values, read_stored_table
from tilth.records import (
    LONGITUDE_BANDS,
    CLIMATE_LAYOUT,
    FARM_LAYOUT,
    FARM_CATEGORIES,
    FARM_KEY,
    FARM_MEASURES,
    SENSOR_MEASURES,
    SOIL_LAYOUT,
    SOIL_MEASURES,
    WRITE_ORDER_COLUMNS,
    YIELD_AND_INPUTS,
)

POSITION_COLUMNS = ["msg_partition", "msg_offset", "line_no"]
WHITESPACE_CHARS = " \t\n\r\f\v"
MISSING_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"}


def select_columns(row, columns, **extra_columns):
    return {**{name: row[name] for name in columns}, **extra_columns}


def get_key(row, key_columns):
    return tuple(row[name] for name in key_columns)


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, key_columns)].append(row)
    return groups


def distinct(rows, key_columns):
    return [group[0] for group in group_rows(rows, key_columns).values()]


def finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def drop_incomplete_rows(rows, columns):
    return [
        row
        for row in rows
        if all(finite_or_none(row[name]) is not None for name in columns)
    ]


def read_double(text):
    text = (text or "").strip(WHITESPACE_CHARS).replace(",", ".")
    try:
        return (
            finite_or_none(float(text)) if set(text) <= set("0123456789+-.eE") else None
        )
    except ValueError:
        return None


def read_int(text, allowed="0123456789+-."):
    text = (text or "").strip(WHITESPACE_CHARS)
    if not set(text) <= set(allowed) or read_double(text) is None:
        return None
    number = int(Decimal(text))
    return number if -(2**31) <= number < 2**31 else None


def read_strict_int(text):
    return read_int(text, "0123456789+-")


def parse_fields(fields, layout, int_parser=read_int):
    parsers = {"int": int_parser, "double": read_double, "string": lambda text: text}
    padded = [*fields, *[None] * len(layout.fields)]
    return {
        name: parsers[dtype](text)
        for (name, dtype), text in zip(layout.fields.items(), padded)
    }


def parse_feed_lines(data_dir, table, layout):
    return [
        {
            **message,
            "line_no": line_no,
            "line": line,
            **parse_fields(line.split(layout.separator), layout),
        }
        for message in read_stored_table(data_dir, table)
        if message["value"] is not None
        for line_no, line in enumerate(
            message["value"].decode(errors="replace").split("\n")
        )
    ]


def summary_stats(values):
    values = [float(value) for value in values if value is not None]
    return {
        "value_count": len(values),
        "mean": statistics.fmean(values) if values else None,
        "deviation": statistics.stdev(values) if len(values) > 1 else None,
        "min_value": min(values, default=None),
        "max_value": max(values, default=None),
    }


def passes_soil_check(line):
    return line["n"] is not None and line["n"] >= 0


def valid_soil(data_dir):
    return list(
        filter(
            passes_soil_check, parse_feed_lines(data_dir, "soil_messages", SOIL_LAYOUT)
        )
    )


def soil_table(data_dir):
    return [
        select_columns(line, POSITION_COLUMNS + SOIL_LAYOUT.names)
        for line in valid_soil(data_dir)
    ]


def soil_summary(data_dir):
    lines = valid_soil(data_dir)
    return [
        {"measure": name, **summary_stats(column_values(lines, name))} for name in "npk"
    ]


def incomplete_soil(data_dir):
    return [
        select_columns(
            line,
            [*POSITION_COLUMNS, "line"],
            null_fields=null_fields,
            also_stored=passes_soil_check(line),
        )
        for line in parse_feed_lines(data_dir, "soil_messages", SOIL_LAYOUT)
        if (
            null_fields := ",".join(
                name for name in SOIL_LAYOUT.names if line[name] is None
            )
        )
    ]


def cleaned(rows):
    rows = drop_incomplete_rows(rows, SOIL_LAYOUT.names)
    normalised = [
        select_columns(row, SOIL_MEASURES, label=row["label"].replace(",", "."))
        for row in rows
    ]
    return distinct(normalised, SOIL_LAYOUT.names)


def clean_soil_feed(data_dir):
    return cleaned(valid_soil(data_dir))


def remove_outliers(rows):
    """Drop IQR outliers one measure at a time; return the remaining rows and per-measure bounds."""
    bounds = {}
    for name in SOIL_MEASURES if rows else []:
        q1, q3 = np.quantile(column_values(rows, name), [0.25, 0.75])
        low, high = bounds[name] = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        rows = [row for row in rows if low <= row[name] <= high]
    return rows, bounds


def prepare_samples(data_dir):
    samples = sorted(
        drop_incomplete_rows(
            read_stored_table(data_dir, "soil_samples"), SOIL_LAYOUT.names
        ),
        key=lambda r: r["seq"],
    )
    return remove_outliers(distinct(samples, SOIL_LAYOUT.names))


def outlier_flags(data_dir):
    _, bounds = prepare_samples(data_dir)
    flags = []
    for line in valid_soil(data_dir):
        outlier_columns = [
            name
            for name, (low, high) in bounds.items()
            if line[name] is not None and not low <= line[name] <= high
        ]
        first_outlier = outlier_columns[0] if outlier_columns else None
        flags.append(
            select_columns(
                line,
                POSITION_COLUMNS,
                outliers=len(outlier_columns),
                first_outlier=first_outlier,
            )
        )
    return flags


def soil_drift(data_dir):
    datasets = list(
        filter(passes_soil_check, read_stored_table(data_dir, "soil_samples"))
    ), valid_soil(data_dir)
    rows = []
    for name in SOIL_MEASURES:
        stored, feed = (
            np.sort(column_values(drop_incomplete_rows(dataset, [name]), name))
            for dataset in datasets
        )
        ecdfs = [
            np.searchsorted(s, [*stored, *feed], "right") / len(s)
            for s in (stored, feed)
            if len(s)
        ]
        rows.append(
            {
                "measure": name,
                "stored_count": len(stored),
                "feed_count": len(feed),
                "stored_mean": summary_stats(stored)["mean"],
                "feed_mean": summary_stats(feed)["mean"],
                "distance": (
                    float(abs(ecdfs[0] - ecdfs[1]).max()) if len(ecdfs) == 2 else None
                ),
            }
        )
    return rows


def file_fields(line):
    """Parse a line with ``csv.reader``, treating carriage returns as ordinary characters."""
    (fields,) = csv.reader(
        [line.replace("\r", "")], delimiter=";", skipinitialspace=True
    )
    return [field.replace("", "\r") for field in fields]


def file_rows(data_dir):
    rows = []
    for line in read_stored_table(data_dir, "soil_file_lines"):
        fields = [
            None if field in MISSING_TOKENS else field
            for field in file_fields(line["line"])
        ]
        if line["line_no"] > 0 and line["line"].strip(" ") and len(fields) <= 8:
            rows.append(
                select_columns(
                    line,
                    ["file_name"],
                    **parse_fields(fields, SOIL_LAYOUT, read_strict_int),
                )
            )
    return rows


def clean_files(data_dir):
    return cleaned(file_rows(data_dir))


def prepared_files(data_dir):
    return remove_outliers(clean_files(data_dir))[0]


def prepared_feed(data_dir):
    return remove_outliers(clean_soil_feed(data_dir))[0]


def farm_rejection(line):
    if not re.fullmatch("F[0-9]+", line["farm_id"]):
        return "bad_id"
    return "null_key" if line["line"].count(",") < 8 else None


def accepted_farms(data_dir):
    lines = filterfalse(
        farm_rejection, parse_feed_lines(data_dir, "farm_messages", FARM_LAYOUT)
    )
    return sorted(lines, key=lambda line: get_key(line, WRITE_ORDER_COLUMNS))


def rejected_farms(data_dir):
    return [
        select_columns(line, [*POSITION_COLUMNS, "line"], reason=farm_rejection(line))
        for line in parse_feed_lines(data_dir, "farm_messages", FARM_LAYOUT)
        if farm_rejection(line)
    ]


def farm_history(data_dir):
    return [
        select_columns(
            line,
            POSITION_COLUMNS + FARM_LAYOUT.names,
            write_no=write_no,
            is_current=write_no == len(versions),
        )
        for versions in group_rows(accepted_farms(data_dir), FARM_KEY).values()
        for write_no, line in enumerate(versions, 1)
    ]


def get_latest_farm_records(data_dir):
    """Return the latest record for each key, sorted by write order."""
    lines = [
        versions[-1]
        for versions in group_rows(accepted_farms(data_dir), FARM_KEY).values()
    ]
    return sorted(lines, key=lambda line: get_key(line, WRITE_ORDER_COLUMNS))


def farm_table(data_dir):
    return [
        select_columns(line, FARM_LAYOUT.names)
        for line in get_latest_farm_records(data_dir)
    ]


def category_profile(data_dir):
    def has_shifted_columns(row):
        return re.fullmatch(r"[0-9]+(\.[0-9]+)?", row["irrigation_type"])

    valid_rows = list(
        filterfalse(has_shifted_columns, get_latest_farm_records(data_dir))
    )
    profile = []
    rows_with_yield = drop_incomplete_rows(valid_rows, ["yield_tons"])
    for column in FARM_CATEGORIES:
        for (category,), rows in group_rows(valid_rows, [column]).items():
            totals = {
                name: math.fsum(row[name] or 0 for row in rows)
                for name in FARM_MEASURES
            }
            indicators = [row[column] == category for row in rows_with_yield]
            try:
                r = statistics.correlation(
                    indicators, column_values(rows_with_yield, "yield_tons")
                )
            except statistics.StatisticsError:
                r = None
            category_fields = {
                "column_name": column,
                "category": category,
                "records": len(rows),
            }
            profile.append({**category_fields, **totals, "yield_r": r})
    return profile


def merged_farms(data_dir):
    records = sorted(
        drop_incomplete_rows(read_stored_table(data_dir, "farm_records"), FARM_KEY),
        key=lambda r: r["seq"],
    )
    table = {
        get_key(record, FARM_KEY): {
            **{n: finite_or_none(record[n]) for n in FARM_LAYOUT.names},
            "outcome": "kept",
        }
        for record in records
    }
    for row in farm_table(data_dir):
        key = get_key(row, FARM_KEY)
        table[key] = {**row, "outcome": "updated" if key in table else "inserted"}
    return list(table.values())


def irrigation_totals(data_dir):
    groups = group_rows(
        drop_incomplete_rows(farm_table(data_dir), ["irrigation_type"]),
        ["irrigation_type"],
    )
    return [
        {
            "irrigation_type": irrigation,
            "records": len(rows),
            **{
                name: math.fsum(filter(None, column_values(rows, name)))
                for name in YIELD_AND_INPUTS
            },
        }
        for (irrigation,), rows in groups.items()
    ]


def fertilizer_ranking(data_dir):
    rows = drop_incomplete_rows(
        farm_table(data_dir), ["soil_type", "fertilizer_used_tons"]
    )
    means = []
    for (crop, soil), group in group_rows(rows, ["crop_type", "soil_type"]).items():
        mean = float(
            statistics.mean(Decimal(str(row["fertilizer_used_tons"])) for row in group)
        )
        aggregates = {"mean_fertilizer_tons": mean, "records": len(group)}
        means.append({"crop_type": crop, "soil_type": soil, **aggregates})
    means.sort(key=lambda row: (-row["mean_fertilizer_tons"], row["soil_type"]))
    return distinct(means, ["crop_type"])


def climate_table(data_dir):
    lines = parse_feed_lines(data_dir, "climate_messages", CLIMATE_LAYOUT)
    return [
        select_columns(line, POSITION_COLUMNS + CLIMATE_LAYOUT.names) for line in lines
    ]


def climate_summary(data_dir):
    rows = climate_table(data_dir)
    return [
        {"band": band, **summary_stats(column_values(rows, band))}
        for band in LONGITUDE_BANDS
    ]


def reconcile_feed_counts(data_dir):
    feeds = {
        "soil": (SOIL_LAYOUT, valid_soil, valid_soil),
        "farm": (FARM_LAYOUT, accepted_farms, farm_table),
        "climate": (CLIMATE_LAYOUT, climate_table, climate_table),
    }
    return [
        {
            "feed": feed,
            "messages": len(read_stored_table(data_dir, f"{feed}_messages")),
            "line_count": len(parse_feed_lines(data_dir, f"{feed}_messages", layout)),
            "accepted": len(get_accepted_rows(data_dir)),
            "stored": len(get_stored_rows(data_dir)),
        }
        for feed, (layout, get_accepted_rows, get_stored_rows) in feeds.items()
    ]


def route_counts(data_dir):
    line_counts, passing_counts = Counter(), Counter()
    for table in ("soil_messages", "climate_messages"):
        for line in parse_feed_lines(data_dir, table, SOIL_LAYOUT):
            field_count = line["line"].count(";") + 1
            route = (
                "climate"
                if field_count >= 18
                else "soil" if field_count >= 8 else "unknown"
            )
            line_counts[table, route] += 1
            passing_counts[table, route] += passes_soil_check(line)
    columns = ["source_table", "route", "line_count", "passing_soil_check"]
    return [
        dict(zip(columns, [*key, line_counts[key], passing_counts[key]]))
        for key in line_counts
    ]


def parse_sensor_reading(payload):
    """Parse the timestamp and readings from a JSON message, or return None if it is invalid."""
    try:
        fields = json.loads(payload.decode(), parse_int=float, parse_constant=int)
        timestamp = datetime.fromisoformat(fields["timestamp"])
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    if fields["timestamp"] != timestamp.replace(tzinfo=None).isoformat(" ", "seconds"):
        return None
    numeric_fields = {
        name: value for name, value in fields.items() if isinstance(value, float)
    }
    return {
        "ts": timestamp,
        **{name: finite_or_none(numeric_fields.get(name)) for name in SENSOR_MEASURES},
    }


def sensor_table(data_dir):
    return [
        select_columns(message, POSITION_COLUMNS[:2], **reading)
        for message in read_stored_table(data_dir, "sensor_messages")
        if (reading := parse_sensor_reading(message["value"]))
    ]


def sensor_hours(data_dir):
    readings = defaultdict(list)
    for row in sensor_table(data_dir):
        for name in SENSOR_MEASURES:
            if row[name] is not None:
                readings[row["ts"].replace(minute=0, second=0), name].append(row[name])
    return [
        {"hour_start": hour, "measure": name, **summary_stats(values)}
        for (hour, name), values in readings.items()
    ]


def read_valid_farm_records(data_dir):
    return sorted(
        drop_incomplete_rows(
            read_stored_table(data_dir, "farm_records"), FARM_LAYOUT.names
        ),
        key=lambda r: r["seq"],
    )


def build_farm_features(rows, fit_rows, use_farm_code=True):
    """Return feature columns by name, with label and one-hot encodings fitted on ``fit_rows``."""
    features = {
        name: column_values(rows, name)
        for name in FARM_MEASURES
        if name != "yield_tons"
    }
    if use_farm_code:
        codes = {
            farm_id: i
            for i, farm_id in enumerate(sorted(set(column_values(fit_rows, "farm_id"))))
        }
        features["farm_id"] = [codes[row["farm_id"]] for row in rows]
    for name in FARM_CATEGORIES:
        for category in sorted(set(column_values(fit_rows, name)))[1:]:
            features[f"{name}_{category}"] = [
                float(row[name] == category) for row in rows
            ]
    return features


def standardise_features(features, train_mask):
    """Return the feature matrix, standardised using the rows selected by ``train_mask``."""
    matrix = np.array(list(features.values()), dtype=float).T
    std = matrix[train_mask].std(axis=0)
    return (matrix - matrix[train_mask].mean(axis=0)) / np.where(std == 0, 1, std)


def assert_near_quantile(estimate, values, probability, relative_error):
    """Assert the estimate's rank is within ``relative_error`` of the target, plus or minus one."""
    values = np.array(values)
    if not len(values):
        assert estimate is None
    else:
        assert (values < estimate).sum() <= (probability + relative_error) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (probability - relative_error) * len(
            values
        ) - 1


def holdout_size(count):
    return -(-count // 5)


def kernel_density(values, points, bandwidth):
    distances = (np.array(points)[:, None] - np.array(values)) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / bandwidth / math.sqrt(math.tau)


def class_report(pairs):
    """Build a classification report from (true, predicted) label pairs."""

    def build_row(kind, label, counts, scores):
        columns = [
            "support",
            "predicted",
            "correct",
            "precision_score",
            "recall_score",
            "f1_score",
        ]
        return {
            "kind": kind,
            "label": label,
            **dict(zip(columns, [*counts, *map(float, scores)])),
        }

    rows, all_scores, supports = [], [], []
    for label in sorted({label for pair in pairs for label in pair}):
        support = sum(y_true == label for y_true, _ in pairs)
        predicted = sum(y_pred == label for _, y_pred in pairs)
        correct = pairs.count((label, label))
        precision = correct / max(predicted, 1)
        recall = correct / max(support, 1)
        all_scores.append(
            [precision, recall, statistics.harmonic_mean([precision, recall])]
        )
        supports.append(support)
        rows.append(
            build_row("class", label, [support, predicted, correct], all_scores[-1])
        )
    if pairs:
        totals = [
            len(pairs),
            len(pairs),
            sum(y_true == y_pred for y_true, y_pred in pairs),
        ]
        rows.append(build_row("macro", "", totals, np.average(all_scores, axis=0)))
        rows.append(
            build_row(
                "weighted", "", totals, np.average(all_scores, axis=0, weights=supports)
            )
        )
        rows.append(build_row("accuracy", "", totals, [totals[2] / len(pairs)] * 3))
    return rows
