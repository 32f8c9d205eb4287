"""A trie of conversations that begin alike, with totals for every subtree.

Conversations share a node for each beginning that they have in common.  A node
is known by its depth and by the sums of two hashes of its turns with their
places; these are summed in blocks, so a long conversation is spread over many
tasks.  Its name is the smallest conversation that passes through it.

Totals of subtrees are rolled up in bands of a fixed height.  Within its band
each node is counted for all its ancestors at once.  Then, from the deepest band
upwards, the finished totals of a band's uppermost nodes are handed to their
ancestors in the band above.  No node is copied more often than a band is high,
and there is one pass for each band, not for each depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.text_words import stored_from_texts
from talentlake.operators.ordering import ordinal
from talentlake.sources.tables import stored

BLOCK = 4096
"""Turns whose hashes are summed in one group."""

IDS_AT_ONCE = 1000
"""Range of conversation ids that are joined into one text."""


def _placed(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, which counts the rows of each ``conv_id`` from 1 in the given order."""
    ranked = stored(ordinal(rows, ["conv_id", *order], "at"), "turns")
    starts = ranked.groupBy("conv_id").agg(F.min("at").alias("start"))
    return ranked.join(starts, "conv_id").withColumn("place", F.col("at") - F.col("start") + 1).drop("at", "start")


def _turns(turns: DataFrame) -> DataFrame:
    texts = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts)


def turn_places(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``, the turns of each conversation counted from 1.

    They are in the order of ``turn``, null first, then of role and text.  Null
    roles and texts are empty.
    """
    return _placed(_turns(turns), [F.col("turn").asc_nulls_first(), "role", "text"]).drop("turn")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, h1, h2, bytes`` of every beginning of every conversation, the empty one too."""
    hashed = _turns(turns).select(
        "conv_id", "turn", *(F.xxhash64(F.lit(k), "role", "text").alias(f"g{k}") for k in (1, 2)), F.octet_length("text").cast("long").alias("bytes"), "role"
    )
    placed = _placed(hashed, [F.col("turn").asc_nulls_first(), "role", "g1", "g2"])
    placed = placed.select(
        "conv_id", F.floor(F.col("place") / BLOCK).alias("block"), F.col("place").alias("depth"), "bytes",
        *(F.xxhash64(F.lit(k), "place", "g1", "g2").cast("decimal(38,0)").alias(f"h{k}") for k in (1, 2)),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(*(F.sum(f"h{k}").alias(f"b{k}") for k in (1, 2)))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.sum(f"b{k}").over(before), F.lit(0)).alias(f"b{k}") for k in (1, 2)))
    sums = placed.select("conv_id", "block", "depth", "bytes", *(F.sum(f"h{k}").over(inside).alias(f"h{k}") for k in (1, 2)))
    sums = sums.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", *((F.col(f"h{k}") + F.col(f"b{k}")).cast("decimal(38,0)").alias(f"h{k}") for k in (1, 2)), "bytes"
    )
    nothing = F.lit(0).cast("long")
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    roots = ids.select("conv_id", nothing.alias("depth"), *(nothing.cast("decimal(38,0)").alias(h) for h in ("h1", "h2")), nothing.alias("bytes"))
    return stored(sums.unionByName(roots), "beginnings")


def _with_tops(beginnings: DataFrame, nodes: DataFrame) -> DataFrame:
    """``conv_id, depth, top``: the smallest conversation with the same beginning.

    Nodes that hold a thousandth of all beginnings or more, so at most a
    thousand, are sent to every task; the others are joined by key.
    """
    keys = ["depth", "h1", "h2"]
    large = F.col("n_convs") * 1000 >= F.lit(beginnings.count())
    marked = stored(beginnings.join(F.broadcast(nodes.where(large).select(*keys, "top")), keys, "left").drop("bytes"), "beginnings")
    rest = marked.where("top IS NULL").drop("top").join(nodes.where(~large).select(*keys, "top"), keys)
    columns = ["conv_id", "depth", "top"]
    return marked.where("top IS NOT NULL").select(*columns).union(rest.select(*columns))


def _lines(tops: DataFrame, height: int) -> DataFrame:
    """For each node, named ``conv_id`` and ``depth``, its ancestors' names from the last depth of the band above to itself."""
    own = F.floor(F.col("depth") / height)
    bands = F.when((F.col("depth") + 1) % height == 0, F.array(own, own + 1)).otherwise(F.array(own))
    here = Window.partitionBy("conv_id", "band").orderBy("depth")
    return (
        tops.select("conv_id", "depth", "top", F.explode(bands).alias("band"))
        .withColumn("line", F.collect_list("top").over(here))
        .where((F.col("band") == own) & (F.col("top") == F.col("conv_id"))).select("conv_id", "depth", "line")
    )


def _for_ancestors(nodes: DataFrame, height: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` of nodes for each of their ancestors in the band, themselves included."""
    above = F.posexplode("line").alias("k", "_top")
    depth = F.col("depth") - F.size("line") + 1 + F.col("k")
    return (
        nodes.select("depth", "line", "n_leaves", "saved_tokens", above)
        .select(F.col("_top").alias("conv_id"), depth.alias("depth"), F.floor(F.col("depth") / height).alias("band"), "n_leaves", "saved_tokens")
        .where(F.floor(F.col("depth") / height) == F.col("band")).groupBy("conv_id", "depth")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )


def _subtree_totals(nodes: DataFrame, height: int) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens`` summed over the subtree of each node."""
    within = stored(_for_ancestors(nodes, height), "band-totals")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    # Only the uppermost nodes of a band and the lowest of the band above take part in the passes.
    parents = nodes.where((F.col("depth") > 0) & (F.col("depth") % height == 0)).select("conv_id", "depth", "parent_conv_id")
    upper = stored(within.join(parents, ["conv_id", "depth"]), "band-roots")
    lower = stored(nodes.where((F.col("depth") + 1) % height == 0).select("conv_id", "depth", "line"), "band-ends")
    totals, handed = within, None
    for depth in range(deepest // height * height, 0, -height):
        finished = upper.where(F.col("depth") == depth)
        if handed is not None:
            more = handed.select("conv_id", "depth", F.col("n_leaves").alias("_leaves"), F.col("saved_tokens").alias("_saved"))
            finished = finished.join(more, ["conv_id", "depth"], "left").select(
                "parent_conv_id",
                (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"),
            )
        sums = finished.groupBy(F.col("parent_conv_id").alias("conv_id")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        handed = stored(_for_ancestors(lower.where(F.col("depth") == depth - 1).join(sums, "conv_id"), height), "handed-up")
        totals = totals.unionByName(handed)
    return totals.groupBy("conv_id", "depth").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over all its texts of ids, which come in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if (row["conv_id"], row["depth"]) == node:
                digest.update(b",")
            else:
                done.append((node, digest.hexdigest()))
                node, digest = (row["conv_id"], row["depth"]), hashlib.sha256()
            digest.update(row["ids"].encode())
        yield _hash_rows(done)
    yield _hash_rows([(node, digest.hexdigest())])


def _hash_rows(done: list[tuple[tuple[int, int] | None, str]]) -> pa.RecordBatch:
    rows = [{"conv_id": node[0], "depth": node[1], "ends_sha256": text} for node, text in done if node]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))


def _end_hashes(tops: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256`` of every node at which conversations end."""
    ends = tops.groupBy("conv_id").agg(F.max(F.struct("depth", "top")).alias("end"))
    texts = (
        ends.groupBy(F.col("end.top").alias("top"), F.col("end.depth").alias("depth"), F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
        .withColumnRenamed("top", "conv_id")
    )
    sorted_texts = texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return stored_from_texts(sorted_texts.mapInArrow(_hash_ids, "conv_id long, depth long, ends_sha256 string"), "ends")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 64) -> DataFrame:
    """Every distinct beginning of conversations as a node.

    ``turns`` has columns ``conv_id, turn, role, text``; others are ignored.
    ``conversations`` holds the ids (``conv_id``) of all conversations, for those
    without turns; by default there are none.  Turns are in the order of
    ``turn``, null first; equal ones by role, then in an order that depends on
    their texts alone.  ``height`` is the height of a band.

    Returned columns, all but the last long: ``conv_id`` (the smallest
    conversation with this beginning) and ``depth`` (its turns), which name the
    node; ``parent_conv_id`` (null at the root); ``n_convs`` (conversations with
    this beginning); ``n_children``; ``n_leaves`` (nodes without children in the
    subtree); ``saved_tokens`` (bytes of text in the subtree that need no second
    copy: those of a node's last turn for each further conversation);
    ``ends_sha256`` (SHA-256 of the ids of conversations that end here, in
    numerical order and joined by commas).

    Null roles and texts are empty.  Turns without a conversation id are left
    out.  Repeated rows are turns of their own.  Without conversations there are
    no nodes, not even a root.
    """
    beginnings = _beginnings(turns, turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id")))
    nodes = stored(beginnings.groupBy("depth", "h1", "h2").agg(F.min("conv_id").alias("top"), F.count(F.lit(1)).alias("n_convs"), F.min("bytes").alias("bytes")), "nodes")
    tops = stored(_with_tops(beginnings, nodes), "tops")
    lines = stored(_lines(tops, height).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.element_at("line", -2))), "lines")
    children = lines.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    sizes = nodes.select(F.col("top").alias("conv_id"), "depth", "n_convs", "bytes")
    known = stored(
        lines.join(sizes, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")),
        "trie",
    )
    totals = _subtree_totals(known, height)
    return (
        known.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(totals, ["conv_id", "depth"])
        .join(_end_hashes(tops), ["conv_id", "depth"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
