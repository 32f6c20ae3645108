"""Language of texts: known words by log frequency, unseen words by ever shorter character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricetide.llm.arrow import map_texts, read_texts, strings

WORD = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4

#: The classifier learns from about this many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
#: Most frequent words, and most frequent n-grams, that the model keeps for each language.
MODEL_ENTRIES = 30_000

#: Word scores that a task remembers between batches.  Forgetting costs time, never correctness.
REMEMBERED = 300_000


def language_counts(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    entries: int = MODEL_ENTRIES) -> DataFrame:
    """Counts of words and n-grams for each language: (lang, size, gram, n).

    ``size`` is 0 for whole words and the length of character n-grams, which are
    taken from words marked ``<word>``.
    """
    words = (labelled.select(F.col(lang_col).alias("lang"),
                             F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("gram"))
             .where("gram != ''").groupBy("lang", "gram").agg(F.count("*").alias("n")))
    marked = F.concat(F.lit("<"), "gram", F.lit(">"))
    grams = [words.select("lang", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(marked) - (size - 1), F.lit(1))),
                lambda i: F.substring(marked, i, size))).alias("gram"), "n")
             .where(F.length("gram") == size).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .withColumn("size", F.lit(size)) for size in range(1, LONGEST_GRAM + 1)]
    every = words.withColumn("size", F.lit(0))
    for g in grams:
        every = every.unionByName(g)
    ranked = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram")
    return (every.where("n > 1 or size > 0").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= entries).select("lang", "size", "gram", "n"))


class LanguageModel:
    """Log-frequency scores per language, from rows of (lang, size, gram, n)."""

    def __init__(self, rows: list[tuple[str, int, str, int]]):
        self.languages = sorted({r[0] for r in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        counts = defaultdict(lambda: np.zeros(len(place)))
        totals = np.ones((LONGEST_GRAM + 1, len(place)))
        for lang, size, gram, n in rows:
            counts[size, gram][place[lang]] += n
            totals[size, place[lang]] += n
        self.scores = {}
        for (size, gram), n in counts.items():
            logs = np.log((n + 0.1) / totals[size])
            self.scores[size, gram] = logs - logs.max()

    def word(self, word: str) -> np.ndarray:
        """Log-likelihood of each language against the best one, for one word."""
        if (0, word) in self.scores:
            return self.scores[0, word]
        marked, total = f"<{word}>", np.zeros(len(self.languages))
        at = 0
        while at < len(marked):
            for size in range(min(LONGEST_GRAM, len(marked) - at), 0, -1):
                if (size, marked[at:at + size]) in self.scores:
                    total = total + self.scores[size, marked[at:at + size]]
                    break
            at += size
        return total


class LanguageScorer:
    """Language and posterior probability of whole texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.table = np.zeros((0, len(self.model.languages)))

    def __call__(self, texts: list[str]) -> tuple[list[str], list[float]]:
        found = [Counter(WORD.findall(t.lower())) for t in texts]
        if len(self.place) > REMEMBERED:
            self._forget()
        new = list(set().union(*found) - self.place.keys())
        if new and self.model.languages:
            self.table = np.concatenate([self.table, [self.model.word(w) for w in new]])
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        names, scores = [], []
        for words in found:
            if not words or not self.model.languages:
                names.append("und")
                scores.append(0.0)
                continue
            at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            total = np.fromiter(words.values(), float, len(words)) @ self.table[at]
            best = int(total.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def detect_language(docs: DataFrame, counts: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score`` of every whole text.

    ``counts`` comes from :func:`language_counts`; its size is bounded by
    languages times entries, so every task gets a copy.  Texts without a letter,
    null ones among them, and any text when nothing was learned, are ``und`` with
    score 0; ties go to the first language in order.
    """
    model = LanguageModel([(r.lang, r.size, r.gram, r.n) for r in counts.select(
        "lang", F.col("size").alias("size"), "gram", "n").toPandas().itertuples(index=False)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = LanguageScorer(shared.value)

        def run(texts: pa.Array) -> dict[str, pa.Array]:
            names, scores = scorer(strings(texts))
            return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

        return run

    return map_texts(docs, keep, text_col, "lang_pred string, score double", make)


def bounded_sample(labelled: DataFrame, id_col: str, most: int) -> DataFrame:
    """All labelled rows when there are at most ``most``, else about that many, chosen by a hash of the id."""
    n = labelled.count()
    if n <= most:
        return labelled
    return labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * most / n))


def language_job(spark: SparkSession, tables_dir: str, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Languages of all documents, learned from the two thirds that are not held out.

    A document is held out when the CRC-32 of its id leaves 1 by 3.  Neither its
    stated language nor its source or id is an input of a prediction.
    """
    docs = read_texts(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labelled = docs.where(~held_out & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()
                          & F.col("text").isNotNull())
    counts = language_counts(bounded_sample(labelled, "doc_id", max_training_docs))
    found = detect_language(docs, counts, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
