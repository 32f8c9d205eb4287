"""Find passages of benchmark items inside documents.

An item counts as present where a document repeats ``window`` consecutive words
of it (all of its words, if it has fewer).  The distinct windows of all items
are the keywords of one Aho-Corasick automaton, which reads each document once
from start to end, however many items there are.

Words are runs of letters, digits and characters outside ASCII, with ``A-Z``
lower-cased.  The automaton reads a normalised copy in which single spaces
separate words; hits are carried back to character offsets of the original.

The automaton is sent to every executor, so its size is limited:
``automaton_chars`` characters of keywords, each of which takes about 43 bytes.  Larger benchmarks are dealt over
several automata, which read the documents one after the other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.llm.text_words import slices, stored_from_texts
from talentlake.sources.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
"""A word after lower-casing."""

# Byte for byte: A-Z to a-z, other ASCII outside letters and digits to a space.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_SCHEMA = "id long, text string, n_words long, spans array<struct<start:long,end:long>>, words array<struct<first:long,last:long>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    # Latin-1 keeps one character for each byte, which is all the automaton needs.
    return f" {b' '.join(words).decode('latin-1')} "


def _window_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, keys = [], []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = normal_words(text)
                found = {_joined(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()
                items += [item] * len(found)
                keys += sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(keys, pa.string())], names=["item", "window"])

    return run


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of closed word ranges, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(keywords, keep_text: bool):
    """A reader of document batches for the automaton of broadcast ``(window, items)`` pairs.

    Columns after ``id, text, words, items`` follow the results, unchanged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for key, items in keywords.value:
            automaton.add_word(key, (key.count(" ") - 1, items))
        automaton.make_automaton()
        for batch in slices(batches, "text"):
            rows = []
            for row in batch.select(["id", "text", "words", "items"]).to_pylist():
                text = row["text"]
                words = normal_words(text)
                row["n_words"], row["spans"] = len(words), []
                normal = _joined(words) if words and len(automaton) else ""
                hits = list(automaton.iter(normal)) if normal else []
                if hits:
                    spaces = [m.start() for m in re.finditer(" ", normal)]
                    ranges = [(r["first"], r["last"]) for r in row["words"]]
                    for end, (count, _) in hits:
                        last = bisect_left(spaces, end) - 1
                        ranges.append((last - count + 1, last))
                    row["words"] = [{"first": a, "last": b} for a, b in _merged(ranges)]
                    row["items"] = sorted({*row["items"], *(item for _, (_, items) in hits for item in items)})
                if row["words"]:
                    places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
                    row["spans"] = [{"start": places[r["first"]][0], "end": places[r["last"]][1]} for r in row["words"]]
                if not keep_text:
                    row["text"] = None
                rows.append(row)
            found = pa.RecordBatch.from_pylist(rows, schema=_ARROW)
            yield pa.RecordBatch.from_arrays([*found.columns, *batch.columns[4:]], names=[*_ARROW.names, *batch.schema.names[4:]])

    return run


_LOWER = {c: c + 32 for c in range(65, 91)}
_ARROW = pa.schema(
    [
        ("id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("words", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: int = 20,
    automaton_chars: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Benchmark passages in every document.

    Returns for each document: ``id_column``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``spans`` (their character ranges in the
    original text, end exclusive, neighbours joined), ``items`` (ids of the
    items found, as sorted strings) and ``contaminated``, true if at least one
    word in ``share`` is hit.  Columns of ``docs`` named in ``carry`` follow, unchanged.

    A null or wordless text has no words and no hits, and so has a null or
    wordless item.  Items that share a window are all found by it; a repeated
    item counts once; an item with a null id is ignored.  Repeated documents each
    have their own row.  An empty benchmark leaves every document clean; other
    columns are ignored.
    """
    spark = docs.sparkSession
    windows = stored(
        benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
        .where("item IS NOT NULL")
        .mapInArrow(_window_batches(window), "item string, window string")
        .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")),
        "windows",
    )
    size = windows.agg(F.sum(F.length("window") + F.length(F.concat_ws(",", "items")))).first()[0] or 0
    parts = 1 + size // automaton_chars
    no_words, no_items = F.array().cast("array<struct<first:long,last:long>>"), F.array().cast("array<string>")
    carried = [f"carried_{k}" for k in range(len(carry))]
    hits = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), no_words.alias("words"), no_items.alias("items"),
        *(F.col(c).alias(name) for c, name in zip(carry, carried)),
    )
    schema = StructType([*StructType.fromDDL(_SCHEMA).fields, *hits.schema.fields[4:]])
    for part in range(parts):
        chosen = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        keywords = spark.sparkContext.broadcast([(r.window, tuple(r["items"])) for r in chosen.toLocalIterator()])
        more = part + 1 < parts
        hits = hits.select("id", "text", "words", "items", *carried).mapInArrow(_scan(keywords, more), schema)
        if more:
            hits = stored_from_texts(hits, "benchmark-hits")
    n_hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + w["last"] - w["first"] + 1)
    contaminated = (n_hit > 0) & (F.lit(share) * n_hit >= F.col("n_words"))
    return hits.select("id", "n_words", n_hit, "spans", "items", contaminated, *carried).toDF(
        id_column, "n_words", "n_hit", "spans", "items", "contaminated", *carry
    )


def contaminated_removed(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without contaminated documents; ``options`` are those of ``benchmark_hits``.

    Each row is judged by its own text, so null and shared ids make no difference.
    """
    hits = benchmark_hits(docs.withColumn("_row", F.struct(*docs.columns)), benchmark, carry=["_row"], **options)
    return stored_from_texts(hits.where("NOT contaminated").select("_row.*"), "not-contaminated")
