"""Joining a large table with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many rows of a few ids or numbers each, a side goes to every task (about 100 MB at most).
BROADCAST_ROWS = 1_000_000


def small_side(side: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has no more than ``most`` rows; a larger one is joined by shuffle.

    The side is counted, so it should be a written table.
    """
    return F.broadcast(side) if side.count() <= most else side
