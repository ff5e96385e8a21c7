"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` only after counting it; beyond the bound, leave the
    join to a shuffle (with adaptive skew handling for hot keys).

    The side is cached while it is counted, so the join reuses the counted
    rows instead of computing the side a second time, whichever way it runs;
    rows that do not fit in memory wait on the executors' disks.
    """
    cached = small.cache()
    return F.broadcast(cached) if cached.count() <= max_rows else cached
