"""Broadcast joins behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest frame, in rows, that is shipped to every executor; larger ones are shuffle-joined.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The frame marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    Scope lists and mapping tables are usually small, but they are data, so
    their size is checked (one small counting job) before they are
    broadcast.  A broadcast side keeps a hot key on the large side (a client
    owning a third of all listings, a state held by most rows) from being
    shuffled into one task; above the limit the join is shuffled and AQE
    splits skewed partitions.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
