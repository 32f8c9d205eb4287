"""Keep one row per key with a deterministic survivor.

A window with ``row_number`` needs every row of a key in one task.  Here the
survivor is the minimum of a struct instead: ``min`` is an ordinary aggregate,
so Spark combines rows map-side before the shuffle and a hot key costs no more
than a cold one.  Struct comparison runs field by field in binary order; a
NULL-flag in front of each value puts NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

SURVIVOR = "_survivor"


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order ascending by ``columns``, NULLs last."""
    fields: list[Column] = []
    for name in columns:
        fields.append(F.col(name).isNull().alias(f"_null_{name}"))
        fields.append(F.col(name).alias(name))
    return fields


def descending_key(column: str, data_type: DataType) -> Column:
    """A value whose ascending order is the descending order of ``column``."""
    if isinstance(data_type, TimestampType):
        return -F.unix_micros(F.col(column))
    if isinstance(data_type, NumericType):
        return -F.col(column)
    raise TypeError(f"cannot order {column} ({data_type}) descending by negation")


def ascending_value(descending: Column, data_type: DataType) -> Column:
    """The value of type ``data_type`` that ``descending_key`` turned into ``descending``."""
    return F.timestamp_micros(-descending) if isinstance(data_type, TimestampType) else -descending


def survivor_struct(order_first: Sequence[Column], columns: Sequence[str]) -> Column:
    """Struct whose minimum is the wanted survivor.

    ``order_first`` are leading sort keys; then ``columns`` ascending with
    NULLs last.  Every column in ``columns`` can be read back from the struct.
    """
    lead = [c.alias(f"_order_{i}") for i, c in enumerate(order_first)]
    return F.struct(*lead, *ascending_nulls_last(columns))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per key: smallest by ``order_by``, then by every other column.

    The remaining columns are compared in schema order, ascending, NULLs last,
    binary string order, and ``tiebreak`` columns last of all (for rows that are
    otherwise equal).  All NULL keys form one group, as in SQL ``GROUP BY``.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by and c not in tiebreak]
    ordered += [c for c in tiebreak if c not in ordered]
    picked = df.groupBy(*keys).agg(F.min(survivor_struct([], ordered)).alias(SURVIVOR))
    return picked.select(*keys, *[F.col(SURVIVOR)[c].alias(c) for c in rest]).select(*df.columns)

