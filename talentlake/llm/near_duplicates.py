"""Near-duplicate documents by fast similarity sketching.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` hundredths; groups are the connected
components of those links.

1. *Sketch.*  Each document's shingles are thrown into ``bands * rows`` bins,
   in rounds: a random bin for each shingle and round, and after as many rounds
   as there are bins one fixed bin for each round, so every bin fills however
   small the set is.  A bin keeps the smallest value of the first round that
   reached it.  Two sets agree in a bin with probability equal to their
   similarity, and the share of equal bins is concentrated around it.
2. *Collapse.*  Documents with equal shingle sets form one class, so thousands
   of copies cost one comparison partner.
3. *Banding.*  Classes that agree in all bins of a band share a bucket.
4. *Verification.*  Each class is compared, on the full sets, with the first
   member that it shares the most buckets with.  In larger buckets where no
   group has the majority then, a few first members are compared with all
   others.  Buckets that still hold more than one group go through an exact join
   on rare shingles.  A large bucket of copies therefore costs a few comparisons
   for each member instead of all pairs, and no link between members of a bucket
   is lost.

At the defaults a pair of similarity 0.8 shares no bucket with probability
``(1 - 0.8**5)**32``, three in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.components import component_roots
from talentlake.llm.text_words import MULTIPLIER, hashed_words, mix, shingle_sets, slices, stored_from_texts
from talentlake.operators.ordering import ordinal
from talentlake.sources.tables import stored

PIVOTS = 4
"""A scattered bucket's members after the first that all others are compared with."""

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set; an empty set's row is all ones."""
    sizes = np.array([len(s) for s in sets])
    sketch = np.full(len(sets) * bins, _EMPTY)
    values = np.concatenate(sets) if len(sets) else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        if not len(values):
            break
        thrown = mix(values + np.uint64((turn + 1) * MULTIPLIER % (1 << 64)))
        bin_ = (thrown >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        # The turn stands above the random part, so an earlier turn always wins.
        value = (np.uint64(turn) << np.uint64(48)) | (mix(thrown) >> np.uint64(16))
        np.minimum.at(sketch, owner * bins + bin_.astype(np.int64), value)
        open_ = (sketch.reshape(-1, bins) == _EMPTY).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
    return sketch.reshape(-1, bins)


def _band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.zeros((len(sketch), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(MULTIPLIER) + sketch[:, k::rows])
    return keys.view(np.int64)


def _sketch_batches(shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(hashed_words(batch.column("text")), shingle)
            keys = _band_keys(similarity_sketches(sets, bands * rows), bands, rows)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    lists,
                ],
                names=["id", "n_shingles", "digest", "bands"],
            )

    return run


def _set_batches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(hashed_words(batch.column("text")), shingle)
            ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                ],
                names=["id", "shingles"],
            )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", F.size("a_set").alias("a_size"), F.size("b_set").alias("b_size"), common.alias("common"))
        .where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("a_size") + F.col("b_size") - F.col("common")))
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """Group near-copies: ``id_column, n_shingles, component_id, kept`` for each document.

    Words are runs of anything but ASCII white space, with ``A-Z`` lower-cased.
    ``n_shingles`` is the size of the document's set; a text shorter than
    ``shingle`` words is one shingle.  ``component_id`` is the smallest id of
    the document's group and ``kept`` marks the document that carries it.

    A null text, or one without words, has an empty set and is a group of its
    own.  Rows that repeat an id share a group with their copies and are all
    kept or all not.  Rows with a null id take no part and have no result.  An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketched = stored_from_texts(
        texts.mapInArrow(
            _sketch_batches(shingle, bands, rows), "id long, n_shingles long, digest binary, bands array<long>"
        ),
        "sketches",
    )
    filled = sketched.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("digest", "n_shingles")
        .agg(F.min(F.struct("id", "bands")).alias("least"))
        .select("digest", "n_shingles", F.col("least.id").alias("class_id"), F.col("least.bands").alias("bands")),
        "classes",
    )
    roots = _class_roots(texts, classes, shingle, percent)
    class_groups = classes.select("digest", "class_id").join(
        roots.select(F.col("node").alias("class_id"), "root"), "class_id", "left"
    ).select("digest", F.coalesce("root", "class_id").alias("component_id"))
    grouped = filled.select("id", "n_shingles", "digest").join(class_groups, "digest").select("id", "n_shingles", "component_id")
    alone = sketched.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def _class_roots(texts: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``node, root`` of every class that is linked with one of a smaller id."""
    members = classes.select(F.explode("bands").alias("key"), "class_id", "n_shingles")
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = ordinal(members.join(shared, "key"), ["key", "class_id"], "at")
    firsts = members.groupBy("key").agg(F.min("at").alias("first"))
    buckets = stored(
        members.join(firsts, "key").select(
            "key", "class_id", "n_shingles", (F.col("at") - F.col("first")).alias("place"), F.col("class_id").alias("group")
        ),
        "buckets",
    )
    # Stored first, so that Spark knows how few ids there are and need not shuffle the texts.
    wanted = stored(buckets.select(F.col("class_id").alias("id")).distinct(), "wanted")
    sets = stored_from_texts(
        texts.join(wanted, "id", "left_semi")
        .mapInArrow(_set_batches(shingle), "id long, shingles array<long>"),
        "shingles",
    )
    roots = component_roots(_confirmed(_nearest_pivots(buckets, percent), sets, percent))
    for pairs in (_scattered_pairs, _rare_shingle_pairs):
        buckets = stored(_unsettled(buckets, roots), "buckets")
        if buckets.isEmpty():
            break
        roots = component_roots(roots.union(_confirmed(pairs(buckets, sets, percent), sets, percent)))
    return roots


def _pivot_pairs(buckets: DataFrame, last: int, percent: int) -> DataFrame:
    """``key, member, pivot`` for each bucket's members and its first ones, up to place ``last``.

    Left out are pairs in one group and pairs whose sizes alone rule out a link.
    """
    pivots = buckets.where(F.col("place") <= last).select(
        "key", F.col("class_id").alias("pivot"), F.col("n_shingles").alias("size"), F.col("group").alias("pivot_group")
    )
    return (
        buckets.join(pivots, "key")
        .where("group != pivot_group")
        .where(F.lit(100) * F.least("n_shingles", "size") >= F.lit(percent) * F.greatest("n_shingles", "size"))
        .select("key", F.col("class_id").alias("member"), "pivot")
    )


def _nearest_pivots(buckets: DataFrame, percent: int) -> DataFrame:
    """Each class with the one first member that it shares the most buckets with."""
    shared = _pivot_pairs(buckets, 0, percent).groupBy("member", "pivot").agg(F.count(F.lit(1)).alias("n"))
    nearest = shared.groupBy("member").agg(F.max(F.struct("n", (-F.col("pivot")).alias("minus_pivot"))).alias("best"))
    return nearest.select(F.col("member").alias("a"), (-F.col("best.minus_pivot")).alias("b"))


def _largest_groups(buckets: DataFrame) -> DataFrame:
    """``key, n, top, top_n``: the size of each bucket, and its largest group so far with its size."""
    groups = buckets.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top")).select(
        "key", "n", F.col("top.group").alias("top"), F.col("top.n").alias("top_n")
    )


def _scattered_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """First members against all others in the larger buckets where no group has the majority yet."""
    scattered = _largest_groups(buckets).where((F.col("n") > 2 * PIVOTS) & (2 * F.col("top_n") <= F.col("n"))).select("key")
    pairs = _pivot_pairs(buckets.join(scattered, "key", "left_semi"), PIVOTS, percent)
    return pairs.select(F.greatest("pivot", "member").alias("a"), F.least("pivot", "member").alias("b")).distinct()


def _unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """The buckets whose members are still in different groups, with the groups so far."""
    grouped = (
        buckets.drop("group").join(roots.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
        .select("key", "class_id", "n_shingles", "place", F.coalesce("root", "class_id").alias("group"))
    )
    apart = (
        grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        .where(F.col("least") != F.col("most")).select("key")
    )
    return grouped.join(apart, "key", "left_semi")


def _rare_shingle_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of unsettled classes that can still be similar enough.

    With each set's shingles in one common order, two similar sets must share
    one among their first few.  Rare shingles come first, so texts that differ
    by words of their own share none there and are never paired.  Of two
    members in different groups, at least one is outside the bucket's largest
    group; only such members look for partners.
    """
    seekers = buckets.join(_largest_groups(buckets).drop("n"), "key").where("group != top").select("class_id").distinct()
    classes = buckets.select("class_id", "group").distinct()
    tokens = sets.withColumnRenamed("id", "class_id").join(classes, "class_id").select("class_id", "group", F.explode("shingles").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("tokens")
    prefix = size - F.ceil(size * percent / 100).cast("int") + 1
    leading = stored(
        tokens.join(counts, "token")
        .groupBy("class_id", "group").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
        .select("class_id", "group", size.alias("size"), F.posexplode(F.slice("tokens", F.lit(1), prefix)))
        .select("class_id", "group", "size", F.col("col.token").alias("token"), (F.col("size") - F.col("pos")).alias("left")),
        "rare-shingles",
    )
    seeking = leading.join(seekers, "class_id", "left_semi").select(
        F.col("class_id").alias("a"), F.col("group").alias("a_group"), F.col("size").alias("a_size"), F.col("left").alias("a_left"), "token"
    )
    # No more shingles can be common than are left in either set from the shared one on.
    possible = F.least("left", "a_left") * (100 + percent) >= F.lit(percent) * (F.col("size") + F.col("a_size"))
    return (
        seeking.join(leading, "token").where((F.col("group") != F.col("a_group")) & possible)
        .select(F.greatest("a", "class_id").alias("a"), F.least("a", "class_id").alias("b")).distinct()
    )


def _numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with a number ``row`` of its own, in the order of ids with null last.

    Of rows that repeat both id and text one is left; a null id repeats no other.
    """
    own = F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text"), own.alias("own"))
    # Sorting by text and place as well spreads rows that share an id over all tasks.
    rows = rows.dropDuplicates(["id", "text", "own"]).orderBy(F.col("id").asc_nulls_last(), F.xxhash64("text"), "own")
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc"), "numbered")
    return rows.withColumn("text", F.col("doc")[text_column])


def near_duplicates_removed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near-copies.

    The one with the smallest id stays, and one with a null id only if no other
    has an id.  Different texts that share an id are documents of their own; of
    rows that repeat both id and text, one stays.  ``options`` are those of
    ``near_duplicate_groups``.
    """

    def kept(rows: DataFrame, key: str, text: str) -> DataFrame:
        groups = near_duplicate_groups(rows, key, text, **options)
        return rows.join(stored(groups.where("NOT kept").select(key), "dropped"), key, "left_anti")

    ids = docs.groupBy(F.col(id_column).cast("long").alias("id")).count()
    if ids.where("id IS NULL OR count > 1").isEmpty():
        return kept(docs, id_column, text_column).select(*docs.columns)
    return kept(_numbered(docs, id_column, text_column), "row", "text").select("doc.*")
