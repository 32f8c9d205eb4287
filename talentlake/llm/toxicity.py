"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are rates, so texts of any length compare: insults for each word,
insults close to a second-person word, capitals, exclamation and other
punctuation, stretched words, and words disguised with symbols or digits.

Insults come from a short English list and from the labelled documents: words
and word beginnings that are significantly more frequent in toxic ones.  Word
beginnings catch the many endings of inflected languages.  The labelled rows
are split in two halves; the trees are fitted on one half with insults learned
from the other, and an isotonic curve that turns margins into probabilities is
fitted the other way round, so neither sees insults picked from its own rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from talentlake.llm.sampling import hashed_sample
from talentlake.llm.text_words import stored_from_texts
from talentlake.llm.toxic_features import count_terms, feature_batches
from talentlake.sources.tables import stored


def _learned_insults(sample: DataFrame, most: int) -> list[set[str]]:
    """Terms typical of toxic texts: by half 0, by half 1 and by both.

    A term counts if at least nine in ten of its texts are toxic and that is
    too many for chance among all terms, by the likelihood ratio against the
    overall share of toxic texts.  At most ``most`` terms are taken from each.
    """
    sizes = Counter({(r.half, r.toxic): r.n for r in sample.groupBy("half", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()})
    counts = (
        sample.mapInArrow(count_terms, "term string, half int, toxic int, n long").groupBy("term")
        .agg(*(
            F.coalesce(F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col("n"))), F.lit(0)).alias(f"n{h}{t}")
            for h in (0, 1) for t in (0, 1)
        ))
    )
    counts = stored_from_texts(counts.where("n01 + n11 > 2"), "terms")
    chance = math.log(max(1, counts.count())) + 2
    found = []
    for halves in ((0,), (1,), (0, 1)):
        toxic, clean = (sum(sizes[h, t] for h in halves) for t in (1, 0))
        if not toxic or not clean:
            found.append(set())
            continue
        share = toxic / (toxic + clean)
        t, c = (sum(F.col(f"n{h}{k}") for h in halves) for k in (1, 0))
        part = t / (t + c)
        ratio = t * F.log(part / share) + F.when(c > 0, c * F.log((1 - part) / (1 - share))).otherwise(0.0)
        best = counts.where((t > 2) & (part >= 0.9)).select("term", ratio.alias("ratio")).where(F.col("ratio") > chance)
        found.append({r.term for r in best.orderBy(F.desc("ratio"), "term").limit(most).collect()})
    return found


def _with_features(rows: DataFrame, insults: list[set[str]], carried: Sequence[str] = ()) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast([sorted(terms) for terms in insults])
    rows = rows.select("id", "text", "half", "toxic", *carried)
    schema = StructType(
        [
            StructField("id", LongType()), StructField("half", IntegerType()), StructField("toxic", IntegerType()),
            StructField("features", ArrayType(DoubleType())), *rows.schema.fields[4:],
        ]
    )
    found = rows.mapInArrow(feature_batches(sent), schema)
    return found.withColumn("features", array_to_vector("features"))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    training: Column | None = None,
    most_rows: int = 20_000,
    most_terms: int = 5_000,
    trees: int = 30,
    depth: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score every document: ``id_column`` and ``score``, from 0 to 1.

    Columns of ``docs`` named in ``carry`` follow, unchanged.

    ``labels`` holds ids and labels 0 or 1; ``training`` is a condition on its
    rows that may be learned from.  The model is fitted on at most ``most_rows``
    of them, chosen by a hash of the id; the score itself depends on nothing but
    the text.

    A null text scores as an empty one.  Rows with null ids are scored too;
    repeated rows have equal scores.  Null labels and labels of other documents
    are ignored.  If the labels lack toxic or clean documents, nothing can be
    learned and all scores are 0.  An empty table gives an empty result.
    """
    allowed = labels.where(training) if training is not None else labels
    chosen = hashed_sample(
        allowed.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .where("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["id"]),
        most_rows,
    )
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # The broadcast side has most_rows short rows at most.
    sample = stored(
        texts.join(F.broadcast(chosen), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int")), "labelled"
    )
    carried = [f"carried_{k}" for k in range(len(carry))]
    every = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.lit(0).alias("half"),
        F.lit(None).cast("int").alias("toxic"), *(F.col(c).alias(name) for c, name in zip(carry, carried)),
    )
    if sample.groupBy("half").agg(F.countDistinct("toxic").alias("n")).where("n = 2").count() < 2:
        return every.select("id", F.lit(0.0), *carried).toDF(id_column, "score", *carry)
    first, second, both = _learned_insults(sample, most_terms)
    known = stored_from_texts(_with_features(sample, [second, first]), "features")
    boosted = GBTClassifier(
        labelCol="toxic", featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=3, seed=7
    ).fit(known.where("half = 0"))

    def margins(rows: DataFrame) -> DataFrame:
        return boosted.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="chance").fit(
        margins(known.where("half = 1")).select("toxic", "margin")
    )
    scored = curve.transform(margins(_with_features(every, [both], carried)).select("id", "margin", *carried))
    return scored.select("id", F.least(F.greatest("chance", F.lit(0.0)), F.lit(1.0)), *carried).toDF(id_column, "score", *carry)


def toxic_documents_removed(docs: DataFrame, labels: DataFrame, training: Column | None = None, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` without those that score ``least`` or more; ``options`` are those of ``toxicity_scores``.

    Each row is judged by its own text, so null and shared ids make no difference.
    """
    rows = docs.withColumn("_row", F.struct(*docs.columns))
    scores = toxicity_scores(rows, labels, training, carry=["_row"], **options)
    return stored_from_texts(scores.where(F.col("score") < least).select("_row.*"), "not-toxic")
