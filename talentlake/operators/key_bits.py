"""Tell rows that a few keys may concern from all others, without a shuffle.

The keys are sent to the rows as a bit table of bounded size.  Keys may share a
bit, so a row can be taken for concerned by chance, but none is missed: use this
where treating a row that is not concerned costs time and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 2**25
"""Bits of the table: 4 MB in at most 524,288 rows of 64."""


def _place(key: str) -> Column:
    return F.pmod(F.col(key), F.lit(PLACES))


def _bit(key: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (_place(key) % 64).cast("int"))


def key_bits(rows: DataFrame, key: str) -> DataFrame:
    """The bit table of the integer column ``key``: ``_word, _bits``."""
    words = rows.where(F.col(key).isNotNull()).select(F.shiftright(_place(key), 6).alias("_word"), _bit(key).alias("_bit"))
    return words.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))


def split_by_bits(rows: DataFrame, key: str, bits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in ``bits``, and those whose key is not (or NULL)."""
    marked = rows.withColumn("_word", F.shiftright(_place(key), 6)).join(F.broadcast(bits), "_word", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
