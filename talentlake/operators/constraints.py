"""Rows a relational table's declared limits would refuse.

Parquet enforces neither primary keys nor ``VARCHAR(n)``, and a cast to
``VARCHAR(n)`` checks nothing, so the limits are tested explicitly and the
offending rows are listed (one row per broken rule) before any write that
enforces them.  Lengths count Unicode characters, not bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_lengths(max_lengths: Mapping[str, int]) -> Column:
    """The rules ``<col>_too_long`` that a row breaks, as an array; a NULL text breaks none."""
    rules = [F.when(F.char_length(F.col(c)) > limit, F.lit(f"{c}_too_long")) for c, limit in max_lengths.items()]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def constraint_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    rule_names: Mapping[str, str] | None = None,
    repeated: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``rule`` and keep one row per (row, broken rule).

    * ``not_null``: columns that must not be NULL (rule ``null_<col>``).
    * ``max_lengths``: column -> most characters allowed (rule ``<col>_too_long``).
    * ``repeated``: key columns that must be unique within ``within``; a row whose
      non-NULL key occurs more than once breaks rule ``repeated_<col>``.  The
      count is an aggregate joined back, so a hot key adds no skew.
    * ``rule_names`` renames rules.
    """
    names = dict(rule_names or {})
    base = df
    checks = []
    for c in not_null:
        checks.append((F.col(c).isNull(), names.get(f"null_{c}", f"null_{c}")))
    for c, limit in (max_lengths or {}).items():
        checks.append((F.char_length(F.col(c)) > limit, names.get(f"{c}_too_long", f"{c}_too_long")))
    if repeated:
        keys = list(within) + list(repeated)
        dupes = (
            df.where(F.col(repeated[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1)
            .select(*keys, F.lit(True).alias("_repeated"))
        )
        base = df.join(dupes, keys, "left")
        checks.append((F.coalesce(F.col("_repeated"), F.lit(False)),
                       names.get(f"repeated_{repeated[0]}", f"repeated_{repeated[0]}")))
    rules = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for cond, rule in checks]), lambda r: r.isNotNull()
    )
    return (
        base.withColumn("rule", F.explode(rules))
        .select(*df.columns, "rule")
    )
