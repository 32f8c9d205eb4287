"""The operators applied to the tables of a folder, each a function ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.chat_format import repaired_chats
from talentlake.llm.collocations import collocations
from talentlake.llm.decontamination import benchmark_hits
from talentlake.llm.language_id import predicted_languages
from talentlake.llm.main_text import main_texts
from talentlake.llm.mixing import mixed_copies
from talentlake.llm.near_duplicates import near_duplicate_groups
from talentlake.llm.packing import packed_tokens
from talentlake.llm.private_data import sanitised_texts
from talentlake.llm.quality import quality_scores
from talentlake.llm.toxicity import toxicity_scores
from talentlake.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold_zero(id_column: str = "doc_id"):
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of 64 rows of 2048 token ids."""
    return packed_tokens(_table(spark, folder, "documents"), vocabulary_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle=2, percent=80)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix weighted 5, 2, 1 by source."""
    mixed = mixed_copies(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~in_fold_zero())
    return scores.select("doc_id", in_fold_zero().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat 13 words or more of a benchmark item."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def chat_repair(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their roles repaired, as rendered turns."""
    return repaired_chats(_table(spark, folder, "conversations"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and a digest of the sanitised text."""
    found = sanitised_texts(_table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *(count(kind) for kind in ("email", "ip", "card", "phone")), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("term"), F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~in_fold_zero())
    return scores.select("doc_id", in_fold_zero().alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    texts = main_texts(_table(spark, folder, "pages"), carry=["url"])
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predicted_languages(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(_table(spark, folder, "documents"), least=30, most=2000)
