"""Severity of toxic texts by cumulative-link regression on sparse word features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from pricetide.llm.arrow import read_texts, staged
from pricetide.llm.language import bounded_sample

#: The regression learns from about this many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
#: Words that can have a weight: at most so many, in at least so many training documents, and as much more
#: frequent in toxic or in clean texts as chance allows at this many standard deviations.
VOCABULARY = 5_000
MIN_DOCS = 3
DEVIATIONS = 5.0
#: Distinct marker words from which a toxic text counts as grade 2 and 3.
GRADE_MARKERS = (3, 6)
REGULARISATION = 1e-4


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")


def one_of_each(labelled: DataFrame) -> DataFrame:
    """One text of those that share their least three-word run by hash, which copies and most near copies do.

    A much copied text would else make its own rare words look telling.
    """
    runs = F.arrays_zip(*[F.slice("words", k, F.greatest(F.size("words"), F.lit(1))) for k in (1, 2, 3)])
    return (labelled.withColumn("least", F.array_min(F.transform(runs, lambda r: F.xxhash64(r)))).groupBy("least")
            .agg(F.min_by(F.struct("toxic", "words"), F.xxhash64("words")).alias("one")).select("one.*"))


def telling_words(labelled: DataFrame) -> list[Row]:
    """Words whose presence goes with the label: (word, marker), the most telling first.

    Markers are at least ten times as common in toxic texts as in clean ones.
    """
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return []
    toxic, clean = F.col("t") / totals.toxic, F.col("c") / totals.clean
    pooled = (F.col("t") + F.col("c")) / (totals.toxic + totals.clean)
    apart = F.abs(toxic - clean) / F.sqrt(pooled * (1 - pooled) * (1 / totals.toxic + 1 / totals.clean))
    return (labelled.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .where((F.col("t") + F.col("c") >= MIN_DOCS) & (pooled < 1)).withColumn("apart", apart)
            .where(F.col("apart") >= DEVIATIONS)
            .select("word", (toxic >= 10 * clean).alias("marker"), "apart")
            .orderBy(F.desc("apart"), "word").limit(VOCABULARY).collect())


def graded(labelled: DataFrame, markers: list[str]) -> DataFrame:
    """``words`` and ``grade`` (0 to 3) from rows with ``words`` and ``toxic``.

    A label says that a text is toxic, not how much, so the number of distinct
    marker words in a toxic text sets its grade.
    """
    found = F.size(F.array_intersect("words", _literal(markers)))
    grade = F.when(F.col("toxic") == 0, 0)
    for k in range(len(GRADE_MARKERS), 0, -1):
        grade = grade.when(found >= GRADE_MARKERS[k - 1], k + 1)
    return labelled.select("words", grade.otherwise(1).alias("grade"))


def _literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def fit_severity(labelled: DataFrame) -> tuple[dict[str, float], list[float]] | None:
    """Weights of words and one intercept for each threshold, or None when no word is telling.

    The model is P(grade >= k) = sigmoid(w x + b_k), with one w for all k.  Each
    text is repeated once for each threshold k with an indicator of k, so that a
    binary regression fits the shared weights and all b_k together.
    """
    labelled = staged(one_of_each(labelled))
    telling = telling_words(labelled)
    if not telling:
        return None
    vocabulary = [r.word for r in telling]
    rows = graded(labelled, [r.word for r in telling if r.marker])
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    features.setBinary(True)
    thresholds = range(1, 2 + len(GRADE_MARKERS))
    each = features.transform(rows).select("features", "grade", F.explode(F.array(*map(F.lit, thresholds))).alias("k"))
    each = each.select("features", (F.col("grade") >= F.col("k")).cast("double").alias("label"),
                       *[(F.col("k") == k).cast("double").alias(f"k{k}") for k in thresholds[1:]])
    joined = VectorAssembler(inputCols=["features", *[f"k{k}" for k in thresholds[1:]]], outputCol="x")
    model = LogisticRegression(featuresCol="x", regParam=REGULARISATION, standardization=False, maxIter=50).fit(
        staged(joined.transform(each).select("x", "label").coalesce(6)))
    weights = model.coefficients.toArray().tolist()
    return dict(zip(vocabulary, weights)), [model.intercept + w for w in [0.0, *weights[len(vocabulary):]]]


def severity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity grade (0 to 3) of every whole text, its most likely lower bound and ``toxic``.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  One row per input row: id,
    ``severity`` as the sum over k of P(grade >= k), ``grade`` as the number of
    thresholds passed with a probability of one half, ``toxic`` when that is at
    least 1.  A null or empty text has no features and takes the base rates; when
    one of the two labels is missing nothing can be learned and all are 0.
    """
    known = labelled.where(F.col("toxic").isin(0, 1)).select(F.col("toxic").cast("int"), words_of(F.col("text")).alias("words"))
    fitted = fit_severity(known)
    if fitted is None:
        return docs.select(id_col, F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(False).alias("toxic"))
    weights, intercepts = fitted
    # Each word counts once in a text, as the features are indicators.
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    present = F.array_intersect(words_of(F.col(text_col)), _literal(list(weights)))
    scored = docs.select(F.col(id_col), F.aggregate(present, F.lit(0.0), lambda a, w: a + table[w]).alias("_score"))
    chances = [1 / (1 + F.exp(-(F.col("_score") + b))) for b in intercepts]
    grade = sum([(c >= 0.5).cast("int") for c in chances[1:]], (chances[0] >= 0.5).cast("int"))
    return (scored.select(id_col, sum(chances[1:], chances[0]).alias("severity"), grade.alias("grade"))
            .withColumn("toxic", F.col("grade") >= 1))


def toxicity_job(spark: SparkSession, tables_dir: str, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Severity of all documents, learned from the labelled ones."""
    docs = read_texts(spark, tables_dir)
    labels = read_texts(spark, tables_dir, "labels").where("doc_id is not null").select("doc_id", "toxic").distinct()
    # The sample's size has a stated bound, so sending it to every task saves shuffling all texts.
    chosen = F.broadcast(bounded_sample(labels, "doc_id", max_training_docs))
    return severity(docs, docs.select("doc_id", "text").join(chosen, "doc_id"))
