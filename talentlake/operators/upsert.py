"""Key-based merge of batches into a current-state table.

Two forms compute the same thing:

* ``upsert`` merges one batch into a table with a full outer join, choosing
  each column by which side holds the row.  It is the building block for a
  single incremental merge.
* ``replay_upserts`` applies any number of ordered batches at once.  Applying
  ``insert whole row, later update some columns`` batch after batch leaves, per
  key, the never-updated columns of the first batch that held the key and the
  updated columns of the last one.  Both are minima of a struct, so the whole
  replay is one aggregation with map-side combining, whatever the number of
  batches, instead of one join per batch.

The minima themselves can be stored (``upsert_state``).  States of different rows
merge into the state of all (``merged_states``), in any order and even if a batch
is split between them, because each keeps the order of the rows it chose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.operators.dedup import ascending_value, descending_key, survivor_struct


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Insert new keys whole; for existing keys take only ``update_cols`` from the batch.

    Never deletes.  Columns are chosen by row presence, so a NULL in the batch
    overwrites, and a column outside ``update_cols`` keeps the stored value
    even when that is NULL.  ``batch`` must hold one row per key.
    """
    keys = list(keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, keys, "full_outer")
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in update_cols:
            cols.append(
                F.when(F.col("b._in_batch"), F.col(f"b.{name}")).otherwise(F.col(f"t.{name}")).alias(name)
            )
        else:
            cols.append(
                F.when(F.col("t._in_target"), F.col(f"t.{name}")).otherwise(F.col(f"b.{name}")).alias(name)
            )
    return joined.select(*cols)


def _kept_rows(
    rows: DataFrame, batch_order: Sequence[str], values: Sequence[str], row_order: Sequence[str], first_values: Sequence[str] | None
) -> tuple[Column, Column]:
    """Structs whose minima are the kept rows of a key's earliest and latest batch.

    They are built inside the minima.  Spark sorts rows by key before it combines
    them, and plain columns take less than half the memory of both structs.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    fields = list(dict.fromkeys([*row_order, *values]))
    # Fields after the last wanted one would only choose between rows that are equal in all wanted ones.
    kept = fields if first_values is None else fields[: max(fields.index(v) for v in first_values) + 1]
    earliest = survivor_struct([F.col(c) for c in batch_order], kept)
    latest = survivor_struct([descending_key(c, types[c]) for c in batch_order], fields)
    return earliest, latest


def upsert_state(
    rows: DataFrame,
    key: str,
    batch_order: Sequence[str],
    values: Sequence[str],
    row_order: Sequence[str] = (),
    count_as: str | None = None,
    first_values: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``key`` the kept row of its earliest batch, ``first``, and of its latest, ``last``.

    A batch is one value of ``batch_order`` (numbers or timestamps).  Within a
    batch the row kept for a key is the smallest by ``row_order``, then by
    ``values``, NULLs last; this is the per-batch dedup.  Both structs begin with
    what orders them and hold all of ``values``; if only ``first_values`` of the
    earliest batch are wanted, ``first`` holds no more than it takes to find them.
    Rows with a NULL key are one key, as in ``GROUP BY``; filter them first to drop
    them.  ``count_as`` adds the number of rows of the key.
    """
    earliest, latest = _kept_rows(rows, batch_order, values, row_order, first_values)
    aggs = [F.min(earliest).alias("first"), F.min(latest).alias("last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return rows.groupBy(key).agg(*aggs)


def upsert_into_state(
    before: DataFrame,
    rows: DataFrame,
    key: str,
    batch_order: Sequence[str],
    values: Sequence[str],
    row_order: Sequence[str] = (),
    first_values: Sequence[str] | None = None,
) -> DataFrame:
    """The state of the rows behind ``before`` and of more ``rows``, in one shuffle of both.

    See ``upsert_state`` for the other arguments.  A stored state is taken apart into the
    plain columns of its latest row.  Its ``first`` is carried along only for keys
    of several batches; for all others it follows from that row.
    """
    earliest, latest = _kept_rows(rows, batch_order, values, row_order, first_values)
    first_type = rows.select(earliest.alias("first")).schema["first"].dataType
    types = {f.name: f.dataType for f in rows.schema.fields}
    fields = list(dict.fromkeys([*row_order, *values]))
    batch = [ascending_value(F.col("last")[f"_order_{i}"], types[c]) for i, c in enumerate(batch_order)]
    one_batch = F.lit(True)
    for i, value in enumerate(batch):
        one_batch = one_batch & F.col("first")[f"_order_{i}"].eqNullSafe(value)
    first = F.struct(*[F.col("first")[f].alias(f) for f in first_type.names])
    stored_rows = before.select(
        key,
        *[value.alias(c) for c, value in zip(batch_order, batch)],
        *[F.col("last")[f].alias(f) for f in fields],
        F.when(~one_batch, first).alias("_first"),
    )
    new_rows = rows.select(key, *batch_order, *fields, F.lit(None).cast(first_type).alias("_first"))
    return stored_rows.union(new_rows).groupBy(key).agg(
        F.min(F.coalesce("_first", earliest)).alias("first"), F.min(latest).alias("last")
    )


def states_together(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """The rows of two states; together they are a state if no key is in both.

    ``one`` may have been stored with more fields than ``other`` has; these are left out.
    """
    def same_fields(side: str) -> Column:
        return F.struct(*[F.col(side)[f].alias(f) for f in other.schema[side].dataType.names]).alias(side)

    if one.select("first", "last").schema != other.select("first", "last").schema:
        one = one.select(key, same_fields("first"), same_fields("last"))
    return one.select(key, "first", "last").union(other.select(key, "first", "last"))


def merged_states(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """The state of all rows behind two states; rows behind both count once.  See ``states_together``."""
    return states_together(one, other, key).groupBy(key).agg(F.min("first").alias("first"), F.min("last").alias("last"))


def replay_upserts(
    rows: DataFrame,
    key: str,
    batch_order: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    row_order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """State per ``key`` after applying every batch of ``rows`` in ``batch_order``.

    The result takes ``first_cols`` from the kept row of the earliest batch
    holding the key and ``last_cols`` from that of the latest; see
    ``upsert_state`` for how batches and kept rows are chosen.
    """
    state = upsert_state(rows, key, batch_order, [*first_cols, *last_cols], row_order, count_as)
    return state.select(
        key, *[F.col("first")[c].alias(c) for c in first_cols], *[F.col("last")[c].alias(c) for c in last_cols], *([count_as] if count_as else [])
    )
