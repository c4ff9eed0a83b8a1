"""Join derived lookup tables, such as codes or per-group statistics, back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tilth.functions.sql import quoted
from tilth.workspace import pin, checkpoint_with_metric

BROADCAST_BYTES = 64 << 20

# A key is hot if it holds more than 1/N of the rows, where N is this value. It gets one salt per
# 1/N of the rows, so N bounds both the number of hot keys and the number of additional salts.
SHARES_OF_A_TABLE = 20_000


def _estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the table's size as a hash table."""
    string_columns = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    nested_columns = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    size_exprs = [
        f"{16 * (len(table.columns) + 2)}L",
        *(f"nvl(octet_length({name}), 0)" for name in string_columns),
        # An element takes at most eight bytes per byte of its string representation.
        *(f"8L * nvl(octet_length(string({name})), 0)" for name in nested_columns),
    ]
    return expr(f"nvl(sum({' + '.join(size_exprs)}), 0) AS bytes")


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a stored or cached table to check whether it is small enough to broadcast."""
    return table.agg(_estimate_table_bytes(table)).first().bytes <= BROADCAST_BYTES


class Lookup:
    """A lookup table that is checkpointed once, with its size estimated in the same pass.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid a shuffle. Larger tables use a
    sort-merge join, with hot keys salted to mitigate skew. Detecting hot keys requires a scan,
    unless ``matches`` names a column that holds the number of matching rows for each key.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], matches: str | None = None
    ):
        self.table, size_bytes = checkpoint_with_metric(
            table, _estimate_table_bytes(table)
        )
        self.key, self.matches = list(key), matches
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner or left join."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.key, how)
        hot_keys = broadcast(self._hot_keys(rows))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.withColumn("_hash", xxhash64(*self.key)).join(
                hot_keys, "_hash", "left"
            )
            return (
                joined_df.fillna({"_salts": 1})
                .withColumn("_salt", salt)
                .drop("_hash", "_salts")
            )

        # Null join keys never match, so their rows can take any salt.
        has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in self.key))
        salt_count = when(has_key, col("_salts")).otherwise(SHARES_OF_A_TABLE)
        # The partition ID spreads duplicate rows too. Salts are deterministic across task retries.
        hashable_columns = [
            quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype
        ]
        row_salt = pmod(F.hash(spark_partition_id(), *hashable_columns), salt_count)
        replicated_df = add_salt(
            self.table, expr("explode(sequence(0, _salts - 1))")
        ).hint("merge")
        return (
            add_salt(rows, row_salt)
            .join(replicated_df, [*self.key, "_salt"], how)
            .drop("_salt")
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the ``_hash`` and salt count (``_salts``) of each hot key."""
        key_hash = xxhash64(*self.key).alias("_hash")
        if self.matches:
            counts = self.table.select(key_hash, col(self.matches).alias("count"))
        else:
            counts = pin(rows.groupBy(key_hash).count())
        rows_per_salt = (
            counts.agg(F.sum("count")).first()[0] or 0
        ) // SHARES_OF_A_TABLE + 1
        hot_keys = counts.where(col("count") > rows_per_salt).groupBy("_hash")
        return pin(hot_keys.agg(ceil(F.sum("count") / rows_per_salt).alias("_salts")))
