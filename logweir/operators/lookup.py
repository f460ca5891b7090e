"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.sources.storage import materialize

BROADCAST_BYTES = 32 * 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup `table` with one row per key, without sending all rows of a hot key to one task.

    The table is materialized once and broadcast if its estimated size is at most `BROADCAST_BYTES`. Otherwise, rows are
    salted with a hash of `spread_by`, and each table row is replicated only for the salts that occur with its key.
    """
    table = materialize(table, "lookup")
    keys = list(keys)
    if (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), keys, "left")
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts))
    )
    salted_table = salted_rows.select(*keys, "salt").distinct().join(table, keys)
    return salted_rows.join(salted_table, [*keys, "salt"], "left").drop("salt")
