"""Language identification: all ways to cut a word, held-out accuracy, and odd rows."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentlake.llm import queries
from talentlake.llm.language_id import Vocabulary, distinct_words, expected_pieces, predicted_languages, word_chances

PIECES = [*(bytes([b]) for b in range(256)), b" a", b"ab", b"aba", b"ba", b" ab", b"bab", b"abab"]


def _content() -> bytes:
    return b"\n".join(base64.b64encode(p) + b" %d" % n for n, p in enumerate(PIECES))


def _cuts(word: bytes):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in PIECES:
            yield from ([PIECES.index(word[:n]), *rest] for rest in _cuts(word[n:]))


def test_sums_over_all_cuts():
    vocabulary = Vocabulary(_content())
    chances = np.random.default_rng(1).random((len(PIECES), 2)) / 100
    letters, lengths, word, text = distinct_words(pa.array(["abab, ba abab", None, "é ab"]))
    assert text.tolist() == [0, 0, 0, 2, 2]
    found = word_chances(vocabulary, letters, lengths, chances)[word]
    words = [b" abab", b" ba", b" abab", " é".encode(), b" ab"]
    for row, w in zip(found, words):
        assert np.allclose(row, np.log(sum(np.prod(chances[cut], axis=0) for cut in _cuts(w))))
    weights = np.bincount(word, minlength=len(lengths))[:, None].astype(float)
    expected = np.zeros(len(PIECES))
    for w in words:
        cuts = list(_cuts(w))
        shares = np.array([np.prod(vocabulary.start[cut]) for cut in cuts])
        for cut, share in zip(cuts, shares / shares.sum()):
            np.add.at(expected, cut, share)
    assert np.allclose(expected_pieces(vocabulary, letters, lengths, weights)[:, 0], expected)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = queries.languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.99


def test_odd_rows(spark):
    # Made-up texts in two made-up languages.
    rows = [(n, *(("xx", "zorb flim ") if n % 2 else ("yy", "quok dapp ")) , "s") for n in range(40)]
    odd = [(None, None, "ZORB FLIM", None), (50, "xx", None, "s"), (50, None, "12 – 34!", "s"), (51, None, "", "s"), (52, None, "quok" * 200_000, "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, score string")
    vocabulary = queries.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    found = {(r.doc_id, r.lang_pred): r.score for r in predicted_languages(docs, vocabulary).collect()}
    assert {k for k in found if k[0] is None or k[0] >= 50} == {(None, "xx"), (50, "und"), (51, "und"), (52, "yy")}
    assert all(0 <= score <= 1 for score in found.values()) and found[50, "und"] == 0
    assert predicted_languages(docs.limit(0), vocabulary).count() == 0
    unknown = predicted_languages(docs, vocabulary, F.lit(False))
    assert unknown.count() == 45 and unknown.where("lang_pred != 'und'").count() == 0


def test_too_many_languages(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("lang"), F.lit("a").alias("text"))
    with pytest.raises(ValueError, match="more than 200 languages"):
        predicted_languages(docs, queries.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
