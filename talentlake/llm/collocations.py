"""Phrases whose words stand together more often than apart, mined level by level.

The texts become a relation of word occurrences, sorted by place and stored.
Merging the relation with itself on adjacent places gives the occurrences of
phrases one word longer; these are counted by phrase, and only occurrences of
frequent phrases stay for the next length.  A phrase is frequent only if all
phrases inside it are, so nothing is lost on the way.

The relation is stored in columns, one row for about two megabytes of text, so
adjacent occurrences always lie in one row.  What is shuffled are counts, summed
over many rows first.  They travel as Arrow tables of thousands of words or
phrases, one for each share of all keys (``_shares``), and each share is summed
alone; the number of shares grows with the texts, so a share does not.
Frequent phrases are sent to the rows as a bit table of fixed size; the few rare
phrases that pass it by chance fail the exact count of the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.text_words import MULTIPLIER, hashed_words, mix, slices, stored_from_texts, text_bytes
from talentlake.sources.tables import stored

LONGEST = 4
"""Most words of a phrase."""

TABLE_BITS = 1 << 26
"""Bits of the table of frequent phrases, 8 MB."""

ROWS_AT_ONCE = 8
"""Rows of occurrences sent to a worker in one batch."""

ROW_BYTES = 1 << 21
"""Text bytes behind one row of occurrences."""

KEYS_AT_ONCE = 1 << 20
"""Words or phrases counted at once before they are shuffled, and about as many in one share after it."""

_GAPS = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _is_one_of(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_BREAK, _OTHER = _is_one_of(_BREAKS), _is_one_of(_BREAKS + _GAPS)


def placed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case, the text each stands in, and its place.

    Places rise by one from word to word inside a piece and by more between
    pieces and between texts.
    """
    data, offsets = text_bytes(texts)
    letter = ~_OTHER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last[:-1] &= ~letter[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=lengths[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(_LOWER[data[letter]]))
    text = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
    return words, text, np.arange(len(starts)) + breaks + text


def _packed(**columns) -> bytes:
    """Columns of one length as a compressed Arrow table."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(tables: pa.Array | pa.ChunkedArray) -> pa.Table:
    """The rows of all packed tables."""
    return pa.concat_tables(pa.ipc.open_stream(table.as_buffer()).read_all() for table in tables).combine_chunks()


def _shares(keys: np.ndarray, count: int, **columns) -> Iterator[pa.RecordBatch]:
    """Deal rows into ``count`` shares by the hashes ``keys``: a packed table for each share that gets any."""
    share = (keys % np.uint64(count)).astype(np.uint16 if count <= 1 << 16 else np.int64)
    order = np.argsort(share, kind="stable")
    ends = np.flatnonzero(np.diff(share[order].astype(np.int64), append=-1)) + 1
    rows = pa.record_batch(columns).take(pa.array(order))
    tables = [_packed(**dict(zip(columns, rows.slice(a, b - a).columns))) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    yield pa.record_batch({"share": pa.array(share[order][ends - 1].astype(np.int64)), "rows": pa.array(tables, pa.binary())})


def _sums(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of ``counts`` in each group; groups are numbered from 0 without gaps."""
    order = np.argsort(groups, kind="stable")
    return np.add.reduceat(counts[order], np.flatnonzero(np.diff(groups[order], prepend=-1))) if len(groups) else counts


def _language_words(langs: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct pair of language and word, and the number of the pair at every place."""
    langs, words = langs.dictionary_encode(), words.dictionary_encode()
    pairs = np.asarray(words.indices, dtype=np.int64) * max(1, len(langs.dictionary)) + np.asarray(langs.indices)
    size = len(words.dictionary) * len(langs.dictionary)
    if size > 4 * len(pairs):
        _, place, numbers = np.unique(pairs, return_index=True, return_inverse=True)
        return place, numbers
    place = np.full(size, -1, dtype=np.int64)
    place[pairs] = np.arange(len(pairs))
    found = place >= 0
    return place[found], (np.cumsum(found) - 1)[pairs]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each slice of texts: its distinct words with their numbers, and its occurrences as codes and gaps."""
    number = TaskContext.get().partitionId() << 33
    for batch in slices(batches, "text", ROW_BYTES):
        words, text, places = placed_words(batch.column("text"))
        langs = batch.column("lang").take(pa.array(text))
        place, codes = _language_words(langs, words)
        terms = _packed(lang=langs.take(pa.array(place)), word=words.take(pa.array(place)), n=pa.array(np.bincount(codes, minlength=len(place))))
        yield pa.record_batch({
            "slice": pa.array([number]), "n_terms": pa.array([len(place)]), "n_words": pa.array([len(codes)]),
            "terms": pa.array([terms]), "codes": pa.array([_bytes(codes)]), "gaps": pa.array([_gaps(places)]),
        })
        number += 1


def _deal_words(count: int):
    """Send the distinct words of every slice to their shares."""

    def dealt(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(tables).combine_chunks()
        if rows.num_rows:
            # No byte parts these words any more.
            keys = hashed_words(rows["word"], np.zeros(256, dtype=bool)).hashes
            yield from _shares(keys, count, **{c: rows[c].combine_chunks() for c in rows.column_names})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                terms = _unpacked(batch.column("terms")[row : row + 1])
                codes = pa.array(np.arange(len(terms), dtype=np.uint32))
                held.append(terms.append_column("code", codes).append_column("slice", pa.repeat(batch.column("slice")[row], len(terms))))
                size += len(terms)
                if size >= KEYS_AT_ONCE // 4:
                    yield from dealt(held)
                    held, size = [], 0
        if held:
            yield from dealt(held)

    return run


NUMBERED = "slice long, ids binary, lang string, word string, id long, n long"


def _number_words(count: int, least: int):
    """Count the words of one share and number the frequent ones.

    Three kinds of rows come out: ``slice, ids`` with the numbers of a slice's
    frequent words, ``lang, word, id, n`` for each frequent word, and ``lang, n``
    with the number of all words of a language.
    """

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        rows = _unpacked(table["rows"])
        langs, words = rows["lang"].combine_chunks(), rows["word"].combine_chunks()
        place, numbers = _language_words(langs, words)
        sums = _sums(numbers, np.asarray(rows["n"]))
        frequent = sums >= least
        ids = np.where(frequent, np.cumsum(frequent) * count - key[0].as_py(), 0)
        if ids.max(initial=0) >> 32:
            raise OverflowError("more than 4 billion frequent words")
        found = pa.array(place[frequent])
        spelled = {"lang": langs.take(found), "word": words.take(found), "id": pa.array(ids[frequent]), "n": pa.array(sums[frequent])}
        totals = pa.table({"lang": langs.take(pa.array(place)), "n": sums}).group_by("lang").aggregate([("n", "sum")])

        kept = np.flatnonzero(frequent[numbers])
        slice_of = np.asarray(rows["slice"])[kept]
        order = np.argsort(slice_of, kind="stable")
        kept, slice_of = kept[order], slice_of[order]
        new = np.flatnonzero(np.diff(slice_of, prepend=-1))
        pairs = np.column_stack([np.asarray(rows["code"])[kept], ids[numbers[kept]]]).astype("<u4")
        packed = [pairs[a:b].tobytes() for a, b in zip(new.tolist(), [*new[1:].tolist(), len(kept)])]
        parts = [{"slice": pa.array(slice_of[new]), "ids": pa.array(packed, pa.binary())}, spelled, {"lang": totals["lang"], "n": totals["n_sum"]}]
        types = {"slice": pa.int64(), "ids": pa.binary(), "lang": pa.string(), "word": pa.string(), "id": pa.int64(), "n": pa.int64()}
        return pa.concat_tables(
            pa.table({c: part[c].cast(t) if c in part else pa.nulls(len(next(iter(part.values()))), t) for c, t in types.items()}) for part in parts
        )

    return run


def _bytes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all their lowest bytes first: the high ones are mostly zero and take no room once compressed."""
    return numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _gaps(places: np.ndarray) -> bytes:
    return _bytes(np.diff(places, prepend=0))


def _relation(gaps: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and words of stored occurrences; the words have a row for each word of the phrase."""
    places = np.cumsum(_numbers(gaps), dtype=np.int64)
    return places, _numbers(words).reshape(-1, len(places)) if len(places) else np.zeros((1, 0), dtype="<u4")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the codes of a row by the numbers of frequent words; other words go."""
    for batch in batches:
        for row in range(batch.num_rows):
            places, codes = _relation(batch.column("gaps")[row].as_py(), batch.column("codes")[row].as_py())
            ids = np.frombuffer(b"".join(batch.column("ids")[row].as_py()), "<u4").reshape(-1, 2)
            table = np.zeros(int(codes.max(initial=0)) + 1, dtype="<u4")
            table[ids[:, 0]] = ids[:, 1]
            words = table[codes[0]]
            kept = words > 0
            yield pa.RecordBatch.from_arrays([pa.array([_gaps(places[kept])]), pa.array([_bytes(words[kept])])], names=["gaps", "words"])


def _merged(places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge occurrences with those a place further on: places, words and two-part keys of the longer phrases."""
    next_to = np.flatnonzero(places[1:] == places[:-1] + 1)
    longer = np.vstack([words[:, next_to], words[-1:, next_to + 1]])
    parts = np.zeros((4, len(next_to)), dtype=np.uint64)
    parts[: len(longer)] = longer
    shift = np.uint64(32)
    return places[next_to], longer, (parts[0] << shift | parts[1]).view(np.int64), (parts[2] << shift | parts[3]).view(np.int64)


def _counted(head: np.ndarray, tail: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases and the sum of their counts; without ``counts`` each counts once."""
    if counts is None and not tail.any():
        head, counts = np.unique(head, return_counts=True)
        return head, np.zeros_like(head), counts
    order = np.lexsort((tail, head)) if tail.any() else np.argsort(head, kind="stable")
    head, tail = head[order], tail[order]
    new = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])) if len(head) else order
    sums = np.diff(new, append=len(head)) if counts is None else np.add.reduceat(counts[order], new) if len(new) else counts
    return head[new], tail[new], sums


def _deal_phrases(count: int):
    """Count phrases one word longer than those of the rows and send the counts to their shares."""

    def dealt(keys: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        head, tail, a = _counted(*(np.concatenate(part) for part in zip(*keys)))
        if len(head):
            yield from _shares(_hashes(head, tail), count, head=pa.array(head), tail=pa.array(tail), a=pa.array(a))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for gaps, words in zip(batch.column("gaps"), batch.column("words")):
                held.append(_merged(*_relation(gaps.as_py(), words.as_py()))[2:])
                size += len(held[-1][0])
                if size >= KEYS_AT_ONCE:
                    yield from dealt(held)
                    held, size = [], 0
        if held:
            yield from dealt(held)

    return run


def _sum_phrases(least: int):
    """The frequent phrases of one share."""

    def run(table: pa.Table) -> pa.Table:
        rows = _unpacked(table["rows"])
        head, tail, a = _counted(*(np.asarray(rows[c]) for c in ("head", "tail", "a")))
        kept = a >= least
        return pa.table({"head": head[kept], "tail": tail[kept], "a": a[kept]})

    return run


def _hashes(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    return mix(head.view(np.uint64) * np.uint64(MULTIPLIER) + mix(tail))


def _bits(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The place of each phrase in the bit table."""
    return (_hashes(head, tail) % np.uint64(TABLE_BITS)).astype(np.int64)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.unique(_bits(*(np.array(batch.column(c), dtype=np.int64) for c in ("head", "tail"))))
        yield pa.RecordBatch.from_arrays([pa.array(bits >> 5), pa.array(1 << (bits & 31))], names=["word", "bits"])


def _keep_frequent(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gaps, words in zip(batch.column("gaps").to_pylist(), batch.column("words").to_pylist()):
                places, longer, head, tail = _merged(*_relation(gaps, words))
                bits = _bits(head, tail)
                kept = table.value[bits >> 5] >> (bits & 31).astype(np.uint32) & np.uint32(1) > 0
                yield pa.RecordBatch.from_arrays([pa.array([_gaps(places[kept])]), pa.array([_bytes(longer[:, kept])])], names=["gaps", "words"])

    return run


def _frequent_phrases(rows: DataFrame, least: int, shares: int) -> DataFrame:
    """``ids, a`` of every phrase of two words or more that occurs ``least`` times."""
    found = []
    for length in range(2, LONGEST + 1):
        dealt = rows.mapInArrow(_deal_phrases(shares), "share long, rows binary").groupBy("share")
        counts = stored_from_texts(dealt.applyInArrow(_sum_phrases(least), "head long, tail long, a long"), "phrases", ROWS_AT_ONCE)
        found.append(counts)
        if length < LONGEST:
            # At most one row for each 32 bits of the table.
            bits = counts.mapInArrow(_set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
            table = np.zeros(TABLE_BITS // 32, dtype=np.uint32)
            table[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64)
            sent = rows.sparkSession.sparkContext.broadcast(table)
            rows = stored_from_texts(rows.mapInArrow(_keep_frequent(sent), "gaps binary, words binary"), "occurrences", ROWS_AT_ONCE)
            sent.unpersist()
    both = [part for c in ("head", "tail") for part in (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(0xFFFFFFFF))]
    return found[0].union(found[1]).union(found[2]).select(F.filter(F.array(*both), lambda w: w > 0).alias("ids"), "a")


def collocations(
    docs: DataFrame,
    least: int = 30,
    most: int = 2000,
    covered: int = 80,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, pieces into
    words at spaces and tabs; ``A`` to ``Z`` are read as ``a`` to ``z``.
    Phrases occur within a piece, at least ``least`` times.  A phrase is scored by
    its weakest cut in two: a million times the share of ``a``, the number of its
    occurrences, in the mean of the numbers of both parts, ``l`` and ``r``; equal
    cuts go to the shorter first part.  Phrases inside a longer one that has
    ``covered`` percent of their occurrences are left out.

    Returned columns: ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all
    words of the language.  Ranks go by score, then ``a``, both falling, then by
    the phrase's bytes.  Null texts are empty, a null language is ``und``.
    Repeated rows count as often as they occur.  An empty table gives no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    rows = texts.mapInArrow(_occurrences, "slice long, n_terms long, n_words long, terms binary, codes binary, gaps binary")
    rows = stored_from_texts(rows, "occurrences")
    n_terms, n_words = rows.agg(F.sum("n_terms"), F.sum("n_words")).first()
    shares = 1 + (n_terms or 0) // KEYS_AT_ONCE
    dealt = rows.select("slice", "terms").mapInArrow(_deal_words(shares), "share long, rows binary").groupBy("share")
    numbers = stored_from_texts(dealt.applyInArrow(_number_words(shares, least), NUMBERED), "words", ROWS_AT_ONCE)
    words = numbers.where(F.col("word").isNotNull()).select("lang", "word", "id", "n")
    totals = numbers.where(F.col("word").isNull() & F.col("lang").isNotNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    ids = numbers.where(F.col("slice").isNotNull()).groupBy("slice").agg(F.collect_list("ids").alias("ids"))
    numbered = rows.select("slice", "codes", "gaps").join(ids, "slice").mapInArrow(_numbered, "gaps binary, words binary")
    numbered = stored_from_texts(numbered, "occurrences", ROWS_AT_ONCE)
    phrases = stored(_frequent_phrases(numbered, least, 1 + (n_words or 0) // KEYS_AT_ONCE), "phrases")

    # Both parts of every cut are frequent too, so their counts are found.
    counts = phrases.union(words.select(F.array("id"), "n"))
    cuts = phrases.select(
        "ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    ).select("ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("tail"))
    scored = (
        cuts.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)"))
        .groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    spans = F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"
    )
    inside = phrases.where(F.size("ids") > 2).select(F.explode(spans).alias("ids"), F.col("a").alias("longer")).groupBy("ids").agg(F.max("longer").alias("longer"))
    left = scored.join(inside, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)")))
    spelled = (
        left.select("ids", "a", "cut", F.posexplode("ids").alias("k", "id")).join(words.drop("n"), "id")
        .groupBy("ids", "a", "cut").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("k", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
