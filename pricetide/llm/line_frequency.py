"""Quality rules for texts: shape of the text itself, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import numbered, read_texts, staged

#: White space between words, as a character class and as the characters themselves.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
#: Length of the windows whose repetition counts.
WINDOW_WORDS = 3
MAX_REPEATED_PCT = 50

#: A line is boilerplate of its host when more than this many of its documents have it, however large the host is.
MAX_LINE_DOCS = 20
#: A document is depleted when less than this share of its words is left without boilerplate.
MIN_LEFT_SHARE = 0.3


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def run_hashes(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Hashes of all windows of ``size`` words."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - (size - 1), F.lit(0))) for k in range(size)]
    return F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w))


def repeated_places(runs: Column) -> Column:
    """Sorted places of hashes that occur twice or more: sorting by hash brings equal ones together."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashes = F.sort_array(runs)
    neighbours = F.arrays_zip(placed.alias("own"), F.concat(F.array(F.lit(None).cast("long")), hashes).alias("before"),
                              F.slice(hashes, 2, F.greatest(F.size(runs), F.lit(1))).alias("after"))
    twice = F.filter(neighbours, lambda n: (n["own"]["h"] == n["before"]) | (n["own"]["h"] == n["after"]))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(F.transform(twice, lambda n: n["own"]["i"])))


def covered(places: Column, size: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``size`` words at the sorted places, each counted once."""
    further = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
    return F.coalesce(F.aggregate(further, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long")


def measured(docs: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """Columns ``keep`` with the counts of each whole text and the place, hash and length in words of every line."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = lambda line: F.trim(F.regexp_replace(F.lower(line), SPACE_CLASS + "+", " "))
    length = lambda line: (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    # One step for each array that the next uses more than once, so that none is computed twice.
    return (docs.select(*keep, text.alias("_text"), _words(text).alias("_words"), F.split(text, "\n").alias("_split"))
            .select("*", run_hashes(F.col("_words")).alias("_runs"), F.transform("_split", plain).alias("_plain"),
                    F.filter("_split", lambda line: F.translate(line, SPACE_CHARS, "") != "").alias("_lines"))
            .select("*", repeated_places(F.col("_runs")).alias("_places"))
            .select(*keep, F.size("_words").cast("long").alias("n_words"),
                    _without(F.col("_text"), SPACE_CHARS).cast("long").alias("word_chars"),
                    (F.length("_text") - _without(F.col("_text"), SYMBOLS)).cast("long").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    covered(F.col("_places")).alias("n_repeat_words"),
                    F.filter(F.transform("_plain", lambda x, i: F.struct(
                        i.alias("place"), F.xxhash64(x).alias("line"), length(x).alias("words"))),
                        lambda x: x["line"] != F.xxhash64(F.lit(""))).alias("lines")))


def without_lines(text: Column, lines: Column, places: Column) -> Column:
    """The text without the lines at the sorted places (from 0); ``lines`` are all its lines."""
    after = F.concat(F.array(F.lit(-1)), places)
    before = F.concat(places, F.array(F.size(lines)))
    left = F.flatten(F.zip_with(after, before, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    return F.when(F.size(places) > 0, F.array_join(left, "\n")).otherwise(text)


def _judged(docs: DataFrame, row: Column, id_col: str, host_col: str, text_col: str, max_line_docs: int = MAX_LINE_DOCS,
            min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """Counts and verdict of each row under its key, with the places of its boilerplate lines, null without any."""
    # Ids may be missing or repeated, so a document is its id and text.
    own = docs.select(row.alias("_row"), F.xxhash64(id_col, text_col).alias("_doc"), id_col, host_col, text_col)
    rows = staged(measured(own, ["_row", "_doc", id_col, host_col], text_col))
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    lines = rows.select("_row", F.col("_doc").alias("doc"), host.alias("host"), F.inline("lines"))
    # Rows bound the distinct documents from above, so only lines in many rows need the exact count.
    often = lines.groupBy("host", "line").count().where(F.col("count") > max_line_docs).drop("count")
    common = (lines.join(often, ["host", "line"], "left_semi").groupBy("host", "line", "doc").agg(F.lit(1))
              .groupBy("host", "line").count().where(F.col("count") > max_line_docs))
    removed = (lines.join(common, ["host", "line"], "left_semi").groupBy("_row")
               .agg(F.sum("words").alias("_gone"), F.sort_array(F.collect_list("place")).alias("_places")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    gone = F.coalesce("_gone", F.lit(0)).cast("long")
    return (rows.drop("lines").join(removed, "_row", "left")
            .withColumns({"base_failed": failed, "n_boilerplate_words": gone,
                          "kept": ~failed & (F.col("n_words") - gone >= min_left_share * F.col("n_words"))}))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                     max_line_docs: int = MAX_LINE_DOCS, min_left_share: float = MIN_LEFT_SHARE) -> DataFrame:
    """Counts of every whole text and whether the document is kept.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    their words in repeated windows.  Of the others, those go whose lines are
    mostly boilerplate: lower-cased lines with single spaces that more than
    ``max_line_docs`` distinct documents of a host have.  ``n_boilerplate_words``
    are the words in such lines, as often as the text has them.

    One row per input row; a repeated row counts as one document.  A null text
    has no words; documents without a host form a host of their own.
    """
    judged = _judged(docs, F.monotonically_increasing_id(), id_col, host_col, text_col, max_line_docs, min_left_share)
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_boilerplate_words")


def drop_rejected(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """The rows that are kept, their texts without boilerplate lines; other lines, their order and all columns stay."""
    rows = numbered(docs)
    judged = _judged(rows, F.col("_row"), id_col, host_col, text_col)
    changes = judged.where(~F.col("kept") | F.col("_places").isNotNull()).select("_row", F.col("kept").alias("_kept"), "_places")
    text = without_lines(F.col(text_col), F.col("_lines"), F.col("_places"))
    return (rows.join(changes, "_row", "left").where(F.coalesce("_kept", F.lit(True)))
            .withColumn("_lines", F.when(F.col("_places").isNotNull(), F.split(text_col, "\n")))
            .withColumn(text_col, text).select(*docs.columns))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of all documents, with their source as host."""
    return quality_verdicts(read_texts(spark, tables_dir))
