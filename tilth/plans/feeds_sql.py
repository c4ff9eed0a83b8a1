"""DuckDB SQL equivalent of the offset audit in ``tilth.plans.feeds``."""

from tilth.plans.common_sql import union_per_column

_OFFSETS = union_per_column(
    "SELECT '{c}' AS feed, msg_partition, msg_offset FROM {c}_messages",
    ["soil", "farm", "climate", "sensor"],
)

OFFSET_GAPS = f"""
SELECT feed, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER rising - 1 AS last_missing,
    last_missing - msg_offset AS lost_messages
FROM {_OFFSETS}
WINDOW rising AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY lost_messages > 0"""
