"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count a dimension may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# Largest estimated size, in bytes, of a dimension that is broadcast.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _field_bytes(field: T.StructField) -> Column:
    """Estimated bytes of one value: measured for text and binary, 8 for anything else."""
    if isinstance(field.dataType, T.StringType | T.BinaryType):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long")
    return F.lit(8).cast("long")


def fits_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    """Whether ``small`` is small enough to send to every executor.

    One job counts its rows and sums an estimate of their size (text and binary values
    measured, other values taken as 8 bytes), each task over its own rows.
    """
    size = sum((_field_bytes(f) for f in small.schema.fields), F.lit(0).cast("long"))
    rows, total = small.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def bounded_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``small`` for broadcast only after checking that it is really small.

    Over either bound the DataFrame is returned unmarked, and Spark plans a shuffle join
    instead (adaptive execution may still broadcast it if the runtime size turns out small).
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows, max_bytes) else small


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ``key`` is in ``ids``, without shuffling wide rows where that can be avoided.

    When there are too many ids to send to every executor, the ids that are *not* wanted may
    still be few enough; rows are then kept by their absence there. Only when both are many
    does Spark shuffle the rows. Rows without a key are never kept.
    """
    ids = ids.select(key)
    if fits_broadcast(ids, max_rows):
        return rows.join(F.broadcast(ids), key, "left_semi")
    unwanted = rows.select(key).where(F.col(key).isNotNull()).join(ids, key, "left_anti")
    if fits_broadcast(unwanted, max_rows):
        return rows.where(F.col(key).isNotNull()).join(F.broadcast(unwanted), key, "left_anti")
    return rows.join(ids, key, "left_semi")
