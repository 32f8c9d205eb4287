"""Bounded samples that do not depend on how rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``rows``, those whose ``id`` has the smallest hash.

    Rows far above the expected limit are dropped where they are read, so the
    final ordering handles little more than the sample, whatever the table's size.
    """
    total = rows.count()
    order = F.xxhash64("id")
    if total > most:
        share = min(1.0, (most + 10 * most**0.5 + 10) / total)
        rows = rows.where(order <= F.lit(int(-(2**63) + share * (2**64 - 1)) if share < 1 else 2**63 - 1))
    return rows.orderBy(order, "id").limit(most)
