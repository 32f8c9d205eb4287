"""Remove personal data and the words that give it away.

Addresses, numbers and cards are found by pattern.  Blanking them is not always
enough: a word that appears almost only beside one person's address still points
to that person.  How much it reveals is measured over the corpus.  For a
protected value ``e`` and a term ``t``, pointwise mutual information
``log(P(e near t) / P(e))`` is the information that ``t`` gives about ``e``, and
``-log P(e)`` is all there is to know.  Terms whose share of it reaches
``threshold`` are generalised to a class or removed, wherever they stand.

``P(e near t)`` is taken at the lower end of its confidence interval, so a term
seen once or twice counts only if that is proof enough.  Equal surroundings are
one sighting: copies of one text prove nothing about a term.

Only words within ``REACH`` of a protected value can be such terms, so the table
of pairs grows with the number of values, not with pairs of words.  Terms are
counted and looked up by joins; what workers hold of them is a bit table of fixed
size, which spares most other words the join.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.text_words import hashed_words, separator_table, slices
from talentlake.sources.tables import stored

KINDS = ("email", "ip", "card", "phone", "term")
"""Kinds of spans in the order they are listed; the last is found by co-occurrence."""

REACH = 8
"""Words on either side of a protected value that count as near it."""

CERTAINTY = 1.28
"""Standard errors below the estimate at which a term is judged: right nine times in ten."""

TABLE_BITS = 26
"""Bits of a hash that choose a term's place in the bit table, which takes 8 MB."""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from each ``@`` so that long words are read once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses, cards and phone numbers: kind, start and end, by kind and then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with spaces in place of the spans; offsets stay."""
    parts, at = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        if end > at:
            parts += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join([*parts, text[at:]])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word near a protected value: hashes of the value, the word and all words near it."""
    for batch in slices(batches, "text"):
        values, terms, places = [], [], []
        for text in batch.column("text").to_pylist():
            spans = pattern_spans(text or "")
            rest = _blanked(text, spans) if spans else ""
            words = [m.span() for m in _WORD.finditer(rest)]
            starts, ends = [a for a, _ in words], [b for _, b in words]
            for kind, start, end in spans:
                before, after = bisect_right(ends, start), bisect_left(starts, end)
                beside = words[max(0, before - REACH) : before] + words[after : after + REACH]
                near = sorted({w.lower() if w.isascii() else w for w in (rest[a:b] for a, b in beside)})
                digest = blake2b(" ".join(near).encode(), digest_size=8).digest()
                values += [f"{kind}:{text[start:end].lower()}"] * len(near)
                places += [int.from_bytes(digest, "little", signed=True)] * len(near)
                terms += near
        if terms:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "little", signed=True) for v in values]),
                    pa.array(hashed_words(pa.array(terms), _SEPARATORS).hashes.view(np.int64)),
                    pa.array(places, pa.int64()),
                ],
                names=["value", "term", "place"],
            )


def _bit_table(terms: DataFrame):
    """A bit for each hash in ``term``, sent to the executors; other hashes may share it."""
    place = F.col("term").bitwiseAND((1 << TABLE_BITS) - 1)
    bits = terms.groupBy(F.shiftright(place, 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(term & 31 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(1 << TABLE_BITS - 5, dtype=np.uint32)
    table[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64)
    return terms.sparkSession.sparkContext.broadcast(table)


def _may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    place = hashes & ((1 << TABLE_BITS) - 1)
    return table[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1) > 0


def _counts(chosen):
    """How often words that may be chosen stand in the texts; the row without a term counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = hashed_words(batch.column("text"), _SEPARATORS).hashes.view(np.int64)
            terms, n = np.unique(hashes[_may_hold(chosen.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *terms.tolist()], pa.int64()), pa.array([len(hashes), *n.tolist()], pa.int64())], names=["term", "n"]
            )

    return run


def _texts_with(chosen):
    """The words of each text that may be chosen, as pairs of the text's key and the word's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hashed_words(batch.column("text"), _SEPARATORS)
            hashes = words.hashes.view(np.int64)
            held = np.flatnonzero(_may_hold(chosen.value, hashes))
            text = np.searchsorted(words.firsts, held, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(hashes[held])], names=["key", "term"])

    return run


def least_share(seen: Column, n: Column, sightings: Column) -> Column:
    """Lower end of Wilson's confidence interval for ``seen / n``, known from this many separate ``sightings``."""
    p = F.least(seen / n, F.lit(1.0))
    v = CERTAINTY**2 * p / sightings
    return (p + v / 2 - F.sqrt(v * (1 - p) + v * v / 4)) / (1 + v)


def disclosing_terms(texts: DataFrame, threshold: float) -> DataFrame:
    """Hashes of the words of ``text`` that reveal a protected value, as column ``term``."""
    near = texts.mapInArrow(_contexts, "value long, term long, place long")
    near = stored(near.groupBy("value", "term", "place").agg(F.count(F.lit(1)).alias("seen")), "contexts")
    pairs = near.groupBy("value", "term").agg(F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("sightings"))
    values = near.groupBy("value", "place").agg(F.max("seen").alias("n")).groupBy("value").agg(F.sum("n").alias("places"))
    counts = texts.mapInArrow(_counts(_bit_table(near)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = stored(counts, "term-counts")
    words = counts.where("term IS NULL").agg(F.sum("n")).first()[0] or 0
    whole = -F.log(F.least(F.col("places") / max(1.0, words / (2 * REACH)), F.lit(1.0)))
    left = -F.log(least_share(F.col("seen"), F.col("n"), F.col("sightings")))
    return (
        pairs.join(values, "value").join(counts.where("term IS NOT NULL"), "term")
        .where((whole > 0) & (whole - left >= threshold * whole)).select("term").distinct()
    )


def _general(word: str) -> str:
    """The class that replaces a disclosing word; one of no class is removed."""
    return "[NUMBER]" if any(c.isdigit() for c in word) else "[NAME]" if word[0].isupper() else ""


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _sanitised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        terms = batch.column("terms")
        words = hashed_words(pc.if_else(terms.is_valid(), batch.column("text"), None), _SEPARATORS)
        found, cleaned = [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            text = text or ""
            spans = pattern_spans(text)
            if terms[k].is_valid:
                places = [m.span() for m in _WORD.finditer(text)]
                taken = _blanked(text, spans)
                hashes = words.hashes[words.firsts[k] : words.firsts[k + 1]].view(np.int64)
                for word in np.flatnonzero(np.isin(hashes, np.asarray(terms[k].values))):
                    start, end = places[word]
                    if taken[start:end] == text[start:end]:
                        spans.append(("term", start, end))
            parts, at = [], 0
            for start, end, kind in sorted((a, b, kind) for kind, a, b in spans):
                if start >= at:
                    parts += [text[at:start], _general(text[start:end]) if kind == "term" else f"[{kind.upper()}]"]
                at = max(at, end)
            found.append([{"kind": kind, "start": a, "end": b} for kind, a, b in spans])
            cleaned.append("".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, pa.list_(_SPAN)), pa.array(cleaned, pa.string())], names=["id", "spans", "sanitised"]
        )


def sanitised_texts(docs: DataFrame, threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find and remove personal data in every document.

    Returns for each row: ``id_column``, ``spans`` (kind, start and end in code
    points, end exclusive; by kind as in ``KINDS``, then start) and
    ``sanitised``, the text with each span replaced by its class.  Spans of
    different kinds may overlap and are then replaced by the first one's class.

    Case is ignored for ``A-Z``.  A null text is an empty one.  Repeated rows
    have equal results, and rows with a null id have theirs too.  An empty table
    gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    terms = stored(disclosing_terms(texts.select("text"), threshold), "disclosing")
    held = texts.select("key", "text").mapInArrow(_texts_with(_bit_table(terms)), "key long, term long").distinct()
    # Terms disclose wherever they stand, so texts whose keys are equal by chance may share a list.
    held = stored(held.join(terms, "term", "left_semi").groupBy("key").agg(F.collect_set("term").alias("terms")), "texts-with-terms")
    return texts.join(held, "key", "left").select("id", "text", "terms").mapInArrow(
        _sanitised, "id long, spans array<struct<kind:string,start:long,end:long>>, sanitised string"
    ).withColumnRenamed("id", id_column)
