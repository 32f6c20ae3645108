"""Personal data in texts: exact patterns, and looser candidates that boosted trees judge."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import map_texts, read_texts, staged, strings
from pricetide.llm.language import bounded_sample
from pricetide.llm.spans import Span, digest

KINDS = ("email", "ip", "card", "phone")

#: The trees learn from the spans in about this many documents, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
#: A candidate is redacted from the score at which this share of held-out candidates was personal data.
MIN_PRECISION = 0.98
TREES, DEPTH = 15, 4

# A match can only begin where its run of characters does, which keeps long runs linear.
MAIL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+\Z")
MAIL_BEHIND = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum([d - 9 * (d > 9) for d in doubled])) % 10 == 0


def _digits(text: str) -> str:
    return "".join([c for c in text if "0" <= c <= "9"])


def base_spans(text: str) -> list[Span]:
    """Spans that pattern and check decide, leftmost and without overlap for each kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_CHARACTERS:
            start -= 1
        behind = MAIL_BEHIND.match(text, at + 1) if start < at else None
        free = behind.end() if behind else at + 1
        if behind:
            found.append((start, 0, free))
        at = text.find("@", free)
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all([len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")])]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


#: An address spelt out to escape harvesting, and anything that digits and their usual separators make up.
SPELT = re.compile(r"(?i)(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|\(at\)|\[at\]|\bat\b)\s?[\w-]{1,63}"
                   r"(?:\s?(?:\.|\(dot\)|\[dot\]|\bdot\b)\s?[\w-]{1,63}){1,5}")
NUMBERED = re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().,/-]{0,3}[0-9]){6,}")
TAIL = re.compile(r"(?<![0-9])[0-9]{1,4}(?:[\x20().-]{1,3}[0-9]{1,4}){2,5}(?![0-9])")

KIND_WORDS = (("mail",), ("ip", "address", "host"), ("card", "visa", "account"), ("phone", "tel", "call", "fax"))


def candidates(text: str) -> list[Span]:
    """Overlapping spans that might be personal data; the kind is what the digits and marks suggest."""
    found = {(m.start(), 0, m.end()) for m in SPELT.finditer(text)}
    for pattern in (NUMBERED, TAIL):
        for m in pattern.finditer(text):
            digits = len(_digits(m[0]))
            dotted = m[0].count(".") == 3
            found.add((m.start(), 1 if dotted else 2 if digits > 12 else 3, m.end()))
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format of a span and its context, as numbers."""
    start, kind, end = span
    own, before = text[start:end].lower(), text[max(0, start - 30):start].lower()
    digits = _digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)]
    return [float(x) for x in (
        kind, len(own), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        groups[-1] if groups else 0, own.count("."), own.count("-"), own.count(" "), own.count("("), "+" in own,
        "@" in own, "(at)" in own or "[at]" in own or " at " in own, "dot" in own, digits[:1] == "0",
        len(digits) > 1 and luhn(digits), len(groups) == 4 and all([int(g) <= 255 for g in re.findall(r"[0-9]{1,3}", own)]),
        len(set(groups)) <= 1, text[start - 1:start].isalnum(), text[end:end + 1].isalnum(),
        *[any([w in before for w in words]) for words in KIND_WORDS])]


def disguised(own: str, kind: int, way: int) -> str:
    """A known span written as people write it when they don't follow the pattern."""
    if kind == 0:
        name, _, host = own.partition("@")
        return (f"{name} at {host.replace('.', ' dot ')}", f"{name}(at){host}",
                f"{name} [at] {host.replace('.', '[dot]')}", f"{name} at {host}")[way % 4]
    if kind == 1:
        return (own.replace(".", " . "), own.replace(".", ". "), own.replace(".", " ."))[way % 3]
    if kind == 2:
        digits = _digits(own)
        return (".", "  ", "/")[way % 3].join([digits[i:i + 4] for i in range(0, len(digits), 4)])
    return (own.lstrip("+"), "00" + own.lstrip("+"), own.lstrip("+").replace(" ", "."))[way % 3]


def examples(text: str, way: int) -> Iterator[tuple[float, list[float]]]:
    """Labelled features: 1 for disguised personal data put in its own place, 0 for other candidates."""
    base, at, parts, places = base_spans(text), 0, [], []
    for start, kind, end in base:
        if start >= at:
            parts.append(text[at:start])
            changed = disguised(text[start:end], kind, way + start)
            first = sum(map(len, parts))
            parts.append(changed)
            places.append((first, first + len(changed)))
            at = end
    changed = "".join(parts) + text[at:]
    for span in candidates(changed):
        overlap = [(a, b) for a, b in places if a < span[2] and span[0] < b]
        if not overlap:
            yield 0.0, features(changed, span)
        elif len(overlap) == 1 and abs(span[0] - overlap[0][0]) + abs(span[2] - overlap[0][1]) <= 2:
            yield 1.0, features(changed, span)


def fit_judge(docs: DataFrame, text_col: str = "text") -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees over candidate features and the calibrated score, or None when nothing can be learned.

    Labels come from the documents: spans that the patterns confirm, rewritten in
    other usual ways, are personal data; candidates elsewhere are not.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for text in strings(batch.column(0)) for way in range(2) for x in examples(text, way)]
            yield pa.record_batch({"label": pa.array([r[0] for r in rows], pa.float64()),
                                   "features": pa.array([r[1] for r in rows], pa.list_(pa.float64()))})

    found = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = staged(found.mapInArrow(run, "label double, features array<double>").coalesce(6))
    fold = F.pmod(F.xxhash64("features"), F.lit(4)) == 0
    rows = rows.withColumn("x", array_to_vector("features")).withColumn("held", fold)
    if rows.where(~F.col("held")).select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="x", maxIter=TREES, maxDepth=DEPTH, seed=5).fit(rows.where(~F.col("held")))
    steps = (model.transform(rows.where("held")).groupBy(F.round(_score(), 2).alias("score"))
             .agg(F.count("*").alias("n"), F.sum("label").alias("right")).orderBy(F.desc("score")).collect())
    right = n = 0
    limit = None
    for s in steps:  # at most 101 rows
        right, n = right + s.right, n + s.n
        if right >= MIN_PRECISION * n:
            limit = max(s.score, 0.5)
    return None if limit is None else (model, limit)


def _score() -> Column:
    return vector_to_array("probability")[1]


def find_personal_data(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Personal data of every whole text.

    One row per input row: id; the counts ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone`` of checked pattern matches and their ``base_sha256``; ``spans``,
    all spans as kind:start:end in code points, end exclusive, sorted by start
    and joined by commas.  Spans that the trees add never overlap a pattern match.
    A null or empty text has none.  ``training`` has the texts to learn from.
    """

    def run(texts: pa.Array) -> dict[str, pa.Array]:
        every = strings(texts)
        base = [base_spans(t) if t else [] for t in every]
        kinds = [[k for _, k, _ in own] for own in base]
        asked = [[{"start": s[0], "kind": s[1], "end": s[2], "features": features(t, s)} for s in candidates(t)
                  if not any([b[0] < s[2] and s[0] < b[2] for b in own])] for t, own in zip(every, base)]
        as_rows = [[{"start": s, "kind": k, "end": e} for s, k, e in own] for own in base]
        span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        return {**{f"n_{k}": pa.array([own.count(i) for own in kinds], pa.int64()) for i, k in enumerate(KINDS)},
                "base_sha256": pa.array([digest(own, KINDS) for own in base]),
                "base": pa.array(as_rows, pa.list_(pa.struct(span))),
                "asked": pa.array(asked, pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64()))])))}

    counts = [f"n_{k}" for k in KINDS]
    found = map_texts(docs, [id_col], text_col, ", ".join(f"{c} long" for c in counts) + ", base_sha256 string, "
                      "base array<struct<start:int,kind:int,end:int>>, "
                      "asked array<struct<start:int,kind:int,end:int,features:array<double>>>", lambda: run)
    judge = fit_judge(training, text_col)
    if judge is None:
        judged = found.withColumn("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    else:
        model, limit = judge
        none = F.array_repeat(F.lit(0.0), model.numFeatures)
        asked = (found.withColumn("row", F.monotonically_increasing_id())
                 .select("*", F.explode_outer("asked").alias("one")).drop("asked")
                 .withColumn("x", array_to_vector(F.coalesce("one.features", none))))
        hit = F.when(F.col("one").isNotNull() & (F.round(_score(), 2) >= limit), F.struct("one.start", "one.kind", "one.end"))
        judged = (model.transform(asked).groupBy("row")
                  .agg(*[F.first(c).alias(c) for c in (id_col, *counts, "base_sha256", "base")],
                       F.collect_list(hit).alias("added")))
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform(F.array_sort(F.array_union("base", "added")),
                         lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return judged.select(id_col, *counts, "base_sha256", F.concat_ws(",", listed).alias("spans"),
                         F.size("added").cast("long").alias("n_added"))


def personal_data_job(spark: SparkSession, tables_dir: str, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Personal data of all documents."""
    docs = read_texts(spark, tables_dir)
    return find_personal_data(docs, bounded_sample(docs, "doc_id", max_training_docs))
