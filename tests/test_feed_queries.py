"""Check ingestion and file queries against row-by-row Python reference implementations."""

import json
import uuid

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, column_values, read_stored_table
from tilth.plans import feeds, soil
from tilth.records import CLIMATE_LAYOUT, SENSOR_MEASURES, SOIL_MEASURES

pytestmark = pytest.mark.parametrize("data", ["sample", "odd", "empty"])

EXPECTED = {
    feeds.soil_running_summary: brute_force.soil_summary,
    feeds.soil_incomplete_rows: brute_force.incomplete_soil,
    feeds.soil_stream_clean: brute_force.clean_soil_feed,
    feeds.soil_stream_outlier_flags: brute_force.outlier_flags,
    feeds.soil_feed_drift: brute_force.soil_drift,
    feeds.farm_report_from_feed: brute_force.category_profile,
    feeds.farm_ingest: brute_force.farm_table,
    feeds.farm_rejected_lines: brute_force.rejected_farms,
    feeds.farm_table_merge: brute_force.merged_farms,
    feeds.farm_write_history: brute_force.farm_history,
    feeds.live_fertilizer_ranking: brute_force.fertilizer_ranking,
    feeds.live_irrigation_totals: brute_force.irrigation_totals,
    feeds.climate_running_summary: brute_force.climate_summary,
    feeds.sensor_ingest: brute_force.sensor_table,
    feeds.sensor_hourly_summary: brute_force.sensor_hours,
    feeds.shared_topic_routing: brute_force.route_counts,
    soil.soil_file_read: brute_force.file_rows,
    soil.soil_file_clean: brute_force.clean_files,
    soil.soil_file_prepare: brute_force.prepared_files,
}
EXPECTED_WITHOUT_IDS = {
    feeds.soil_ingest: brute_force.soil_table,
    feeds.climate_ingest: brute_force.climate_table,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_brute_force(results, folders, query, data):
    assert_same_rows(results(query, data), EXPECTED[query](folders[data]))


@pytest.mark.parametrize("query", EXPECTED_WITHOUT_IDS)
def test_ingested_rows_match_and_have_distinct_uuids(results, folders, query, data):
    rows = [dict(row) for row in results(query, data)]
    ids = {row.pop("id") for row in rows}
    assert len(ids) == len(rows)
    assert all(
        str(uuid.UUID(row_id)) == row_id and uuid.UUID(row_id).version == 3
        for row_id in ids
    )
    assert_same_rows(rows, EXPECTED_WITHOUT_IDS[query](folders[data]))


@pytest.mark.parametrize("query", [feeds.climate_history_append])
def test_climate_history_preserves_existing_rows_and_appends_new_ones(
    results, folders, query, data
):
    rows = results(query, data)
    assert len({uuid.UUID(row["id"]) for row in rows if row["is_new"]}) == sum(
        column_values(rows, "is_new")
    )
    existing = [
        {**row, "is_new": False}
        for row in read_stored_table(folders[data], "climate_history")
    ]
    assert_same_rows([row for row in rows if not row["is_new"]], existing)
    appended = [row for row in rows if row["is_new"]]
    expected = brute_force.climate_table(folders[data])
    assert_same_rows(
        *(
            [brute_force.select_columns(row, CLIMATE_LAYOUT.names) for row in records]
            for records in (appended, expected)
        )
    )


@pytest.mark.parametrize("query", [feeds.soil_running_quartiles])
def test_running_quartiles_are_within_rank_tolerance(results, folders, query, data):
    lines = brute_force.valid_soil(folders[data])
    assert column_values(results(query, data), "measure") == SOIL_MEASURES
    for row in results(query, data):
        values = np.array(
            [v for v in column_values(lines, row["measure"]) if v is not None]
        )
        assert row["value_count"] == len(values)
        for name, probability in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            brute_force.assert_near_quantile(row[name], values, probability, 0.01)


@pytest.mark.parametrize("query", [feeds.sensor_publish])
def test_each_reading_is_published_as_one_json_message(results, folders, query, data):
    def round_or_none(value):
        return None if brute_force.finite_or_none(value) is None else round(value, 2)

    expected = [
        {
            "timestamp": reading["ts"] and reading["ts"].strftime("%Y-%m-%d %H:%M:%S"),
            **{name: round_or_none(reading[name]) for name in SENSOR_MEASURES},
        }
        for reading in read_stored_table(folders[data], "sensor_readings")
    ]
    payloads = [json.loads(row["message"]) for row in results(query, data)]
    assert_same_rows(payloads, expected)
    for payload, row in zip(payloads, results(query, data)):
        assert list(payload.values()) == list(row.values())[1:]
