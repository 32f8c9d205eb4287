"""Mix the sources of a corpus to target weights.

Words are summed for each source, each source gets a target, and the ratio of
the two is its repetition rate.  A document is emitted ``floor(rate)`` times
and once more with a probability equal to the rest of the rate.  That draw is
a hash of the document's id and the seed, so reruns agree.

Independent draws leave a source with few long documents far off its target.
So the limit that a draw must stay below is read from the draws themselves: it
is the point below which that share of the source's words lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.ordering import ordinal
from talentlake.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 4096
"""Parts of the range of draws in which a source's words are counted."""


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets for ``source, source_size``: shares by weight, none above ``most`` times its size.

    Sources take the weights in turn, in code point order with null last.  What
    a full source cannot take is shared anew among the others, by weight, until
    no target is above its limit.  Each pass sums the table once; only the sums
    reach the driver.
    """
    numbered = ordinal(sizes, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    table = stored(
        numbered.select(
            "source", "source_size", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight")
        ),
        "source-weights",
    )
    limit = F.col("source_size") * float(most)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while total:
        taken, weight = table.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        new = (total - taken) / weight if weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
        full = F.col("weight") * level >= limit
    return table.select("source", "source_size", F.when(full, limit).otherwise(F.col("weight") * level).alias("target"))


def draw_limits(steps: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Add to ``targets`` the whole copies (``whole``) and the limit of draws for one more (``limit``).

    ``steps`` has the words of each source by the step that their documents'
    draws lie in, at most ``STEPS`` rows a source.
    """
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    rates = targets.withColumn("whole", F.floor(rate)).withColumn("wanted", (rate - F.col("whole")) * F.col("source_size"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    counted = steps.where("words > 0").select(F.col("source").alias("of"), "step", "words", up_to.alias("up_to"))
    # The step in which the wanted words are reached, and how far into it.
    inside = (F.col("wanted") - F.col("up_to") + F.col("words")) / F.col("words")
    limits = (
        rates.join(counted, F.col("source").eqNullSafe(F.col("of")) & (F.col("up_to") >= F.col("wanted")), "left")
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.min(F.struct("step", inside.alias("inside"))).alias("reached"))
    )
    limit = (F.col("reached.step") + F.col("reached.inside")) / STEPS
    return limits.select("source", "source_size", "target", "whole", F.coalesce(limit, F.lit(0.0)).alias("limit"))


def mixed_copies(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    Adds to every row of ``docs``: ``size`` (words), ``source_size``, ``target``
    (words its source should give), ``copies`` and ``taken`` (words it gives,
    copies counted).  Columns of ``docs`` with those names are replaced.

    A null text has size 0.  Rows with a null source form one source of their
    own.  Rows that repeat an id share its draw.  A source without words has
    target 0 and none of its documents is taken.  An empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    mixed = _with_shares(docs, weights, most, seed, id_column, text_column, source_column)
    kept = [c for c in docs.columns if c not in added]
    return mixed.select(*(F.col("doc")[c].alias(c) for c in kept), *added)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated as ``mixed_copies`` says."""
    mixed = _with_shares(docs, weights, most, seed, id_column, text_column, source_column)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def _draw(id_column: str, seed: int) -> Column:
    """53 bits of a hash, as a number from 0 up to but not including 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 11) / float(1 << 53)


def _with_shares(
    docs: DataFrame, weights: Sequence[float], most: float, seed: int, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    """The rows of ``docs`` as ``doc``, and the five added values."""
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    draw = _draw(id_column, seed)
    steps = docs.groupBy(F.col(source_column).alias("source"), F.floor(draw * STEPS).alias("step")).agg(F.sum(size).alias("words"))
    steps = stored(steps, "source-words")
    sizes = stored(steps.groupBy("source").agg(F.sum("words").alias("source_size")), "sources")
    limits = draw_limits(steps, source_targets(sizes, weights, most), most)
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"), draw.alias("draw"), F.col(source_column).alias("of"))
    copies = F.col("whole") + (F.col("draw") < F.col("limit")).cast("long")
    return (
        rows.join(stored(limits, "targets"), F.col("of").eqNullSafe(F.col("source")))
        .select("doc", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
    )
