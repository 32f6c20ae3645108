"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both token sequences of a text cover the same bytes.  Walking along both, the
token that ends first gives way to its successor; where both end together the
text is cut.  The texts of a batch take each step of the walk at once, as
vectors of positions, and leave it when they are finished.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pricetide.llm.arrow import read_texts, strings, write_stage
from pricetide.llm.byte_pairs import SPLIT_PATTERN
from pricetide.llm.token_counts import SPACE_PIECE

#: Texts are aligned together until they hold so many characters.
PART_CHARS = 2 << 20
LANE_TOKENS = 512

#: Token ids of both sides, the positions of tokens that share a byte, and how many tokens lie before each cut.
ALIGNED = ("a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>, "
           "cut_a array<int>, cut_b array<int>")


def byte_letters() -> dict[str, int]:
    """The letter for each byte in byte-level vocabularies: printable bytes stand for themselves, others follow at 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token of a vocabulary, and the ids of a space followed by each text.

    A ``lossless`` vocabulary has a token for every byte and changes no text.
    """

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]], lossless: bool = False):
        self.bytes, self.encode, self.lossless = tokens, encode, lossless
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; none for an empty text or one that they don't give back byte by byte."""
        return [np.array(ids if t and self.gives_back(t, ids) else [], np.int32)
                for t, ids in zip(texts, self.encode(texts))]

    def gives_back(self, text: str, ids: list[int]) -> bool:
        return self.lossless or b"".join([self.bytes[i] for i in ids]) == (" " + text).encode()


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary in which special strings are plain text.

    Its merges are listed by the ids that they make, so that ids are ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    letters = byte_letters()
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in model["vocab"].items():
        tokens[i] = bytes(letters[c] for c in token)
    single = {i for i, t in enumerate(tokens) if len(t) == 1}
    if len(single) < 256:
        raise ValueError(f"{path}: some bytes have no token")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={tokens[i]: i for i in sorted(single | {*merged})})
    return Vocabulary(tokens, lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], lossless=True)


def piece_vocabulary(path: str) -> Vocabulary:
    """A piece vocabulary, which writes a space as a mark and single bytes as ``<0xHH>``, and adds the space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_PIECE, " ").encode()
              for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]
    return Vocabulary(tokens, lambda texts: model.encode(texts, num_threads=1))


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First tokens and end of each document's walk; long documents are walked in several places at once.

    Every ``LANE_TOKENS``-th A token starts a lane of its own if a B token starts there too.
    """
    further = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS)
    further = further[np.isin(ends_a[further - 1], ends_b, assume_unique=True)]
    first = np.union1d(starts[:-1][np.diff(starts) > 0], further)
    before = np.where(first > 0, ends_a[first - 1], 0) if len(first) else first
    return first, np.searchsorted(ends_b, before, "right"), np.append(first[1:], len(ends_a))[:len(first)]


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray,
             stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (positions in A and in B) in text order, and which of them end in a cut.

    ``a`` and ``b`` hold the first token of each lane on either side and
    ``stop`` the end of its A tokens, all counted through the whole batch, as
    are the byte positions at which tokens end.
    """
    size = len(ends_a) + len(ends_b)
    # The sum of both positions grows with every step, through all documents: it is the place of a link.
    link_a, link_b, cut = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, bool)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        place = a + b
        link_a[place], link_b[place], cut[place] = a, b, end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if np.count_nonzero(going) < len(going):
            a, b, stop = a[going], b[going], stop[going]
    made = link_a >= 0
    return link_a[made], link_b[made], cut[made]


def offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def align_batch(texts: list[str], vocabularies: tuple[Vocabulary, Vocabulary]) -> dict[str, pa.Array]:
    """The columns of ``ALIGNED`` for a batch of texts."""
    ids = [vocabulary(texts) for vocabulary in vocabularies]
    for d, pair in enumerate(zip(*ids)):
        if not all(map(len, pair)):
            ids[0][d] = ids[1][d] = pair[0][:0]
    starts = [offsets(np.fromiter(map(len, own), np.int64, len(own))) for own in ids]
    flat = [np.concatenate([*own, np.zeros(0, np.int32)]) for own in ids]
    ends = [np.cumsum(v.sizes[own]) for v, own in zip(vocabularies, flat)]
    link_a, link_b, cut = lockstep(*ends, *lanes(*ends, starts[0]))
    doc = np.repeat(np.arange(len(texts)), np.diff(starts[0]))[link_a]
    links, cuts = offsets(np.bincount(doc, minlength=len(texts))), offsets(np.bincount(doc[cut], minlength=len(texts)))
    link_a, link_b = link_a - starts[0][doc], link_b - starts[1][doc]
    return {"a_ids": lists(flat[0], starts[0]), "b_ids": lists(flat[1], starts[1]),
            "link_a": lists(link_a, links), "link_b": lists(link_b, links),
            "cut_a": lists(link_a[cut] + 1, cuts), "cut_b": lists(link_b[cut] + 1, cuts)}


def aligned_parts(docs: DataFrame, byte_level: str, pieces: str, keep: list[str], text_col: str, schema: str,
                  make: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> DataFrame:
    """Columns ``keep`` followed by what ``make`` returns for their alignment, in parts of bounded size.

    ``make`` gets a batch of ``keep`` and ``ALIGNED`` and returns columns.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    kept = T.StructType([docs.schema[c] for c in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_level_vocabulary(byte_level), piece_vocabulary(pieces)
        for batch in batches:
            texts = strings(batch.column(len(keep)))
            ends = np.cumsum([len(t) for t in texts]) // PART_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)] if texts else []
            for start, end in zip(cuts, cuts[1:]):
                columns = dict(zip(keep, batch.slice(start, end - start).columns))
                aligned = columns | align_batch(texts[start:end], vocabularies)
                made = make(pa.RecordBatch.from_arrays(list(aligned.values()), names=list(aligned)))
                yield pa.RecordBatch.from_arrays([*columns.values(), *made.values()], names=[*keep, *made])

    return source.mapInArrow(run, T.StructType(kept.fields + T.StructType.fromDDL(schema).fields))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and the alignment (``ALIGNED``) of each text's tokens in two vocabularies.

    ``byte_level`` and ``pieces`` name the two vocabulary files, to be found on
    every executor.  All lists are empty for a null or empty text, and for one
    that a vocabulary does not give back byte by byte.
    """
    names = T.StructType.fromDDL(ALIGNED).fieldNames()
    return aligned_parts(docs, byte_level, pieces, keep, text_col, ALIGNED,
                         lambda aligned: {name: aligned.column(name) for name in names})


@cache
def id_names(last: int) -> np.ndarray:
    """Each id up to the last (or beyond) followed by a comma, a bar and a semicolon."""
    if last & (last + 1):
        return id_names((1 << last.bit_length()) - 1)
    return np.array([f"{i}{mark}" for i in range(last + 1) for mark in ",|;"], dtype=object)


class Groups:
    """The token groups between cuts, of all documents of a batch of aligned rows."""

    def __init__(self, batch: pa.RecordBatch):
        self.size = batch.num_rows
        column = {c: batch.column(c) for c in ("a_ids", "b_ids", "link_a", "link_b", "cut_a", "cut_b")}
        flat = {c: v.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c, v in column.items()}
        starts = {c: offsets(v.value_lengths().to_numpy(zero_copy_only=False)) for c, v in column.items()}
        self.a_ids, self.b_ids, self.a_starts, self.b_starts = (flat["a_ids"], flat["b_ids"], starts["a_ids"],
                                                                starts["b_ids"])
        self.doc = np.repeat(np.arange(self.size), np.diff(starts["cut_a"]))
        self.a_end = flat["cut_a"] + self.a_starts[self.doc]
        self.b_end = flat["cut_b"] + self.b_starts[self.doc]
        self.a_size, self.b_size = np.diff(self.a_end, prepend=0), np.diff(self.b_end, prepend=0)
        self.a_group = np.repeat(np.arange(len(self.doc)), self.a_size)
        self.b_group = np.repeat(np.arange(len(self.doc)), self.b_size)
        doc = np.repeat(np.arange(self.size), np.diff(starts["link_a"]))
        self.link_a, self.link_b = flat["link_a"] + self.a_starts[doc], flat["link_b"] + self.b_starts[doc]

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, values, self.size).astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group, A id, B id and number of links for the tokens that share a group.

        Where one side has a single token, its links are all there is.  In other
        groups each distinct id of one side meets each distinct id of the other.
        """
        crossed = (self.a_size > 1) & (self.b_size > 1)
        plain = ~crossed[self.a_group[self.link_a]]
        a, b = self.link_a[plain], self.link_b[plain]
        group, once = self.a_group[a], np.ones(len(a), np.int64)
        sides = []
        for ids, of in ((self.a_ids, self.a_group), (self.b_ids, self.b_group)):
            inside = crossed[of]
            key, times = np.unique(of[inside] << 32 | ids[inside], return_counts=True)
            sides.append((key >> 32, key & 0xFFFFFFFF, times))
        (ga, ia, ta), (gb, ib, tb) = sides
        first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
        left = np.repeat(np.arange(len(ga)), last - first)
        right = np.arange(len(left)) - np.repeat(offsets(last - first)[:-1], last - first) + first[left]
        return (np.concatenate([group, ga[left]]), np.concatenate([self.a_ids[a], ia[left]]),
                np.concatenate([self.b_ids[b], ib[right]]), np.concatenate([once, ta[left] * tb[right]]))

    def digests(self) -> list[str]:
        """Lowercase hex of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        size = len(self.a_ids) + len(self.b_ids)
        written = np.zeros(size, np.int64)
        a, b = np.arange(len(self.a_ids)), np.arange(len(self.b_ids))
        # An id is followed by a comma, at the end of a group's A side by a bar, at the end of a group by a semicolon.
        written[a + (self.b_end - self.b_size)[self.a_group]] = self.a_ids * 3 + (a + 1 == self.a_end[self.a_group])
        written[b + self.a_end[self.b_group]] = self.b_ids * 3 + 2 * (b + 1 == self.b_end[self.b_group])
        names = id_names(int(written.max(initial=0)) // 3)[written].tolist()
        starts = (self.a_starts + self.b_starts).tolist()
        return [hashlib.sha256("".join(names[s:e])[:-1].encode()).hexdigest() if e > s else ""
                for s, e in zip(starts, starts[1:])]


#: A document with its links: places in its batch's list of id pairs, and how
#: often each occurs.  The list is in ``pairs`` of the batch's first document.
LINKED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, batch long, pair array<int>, "
          "times array<long>, pairs array<struct<a: int, b: int, docs: long>>")


def linked_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    groups = Groups(batch)
    group, a, b, times = groups.pairs()
    place, codes = pd.factorize(a << 32 | b)
    where, key = pd.factorize(groups.doc[group] * max(1, len(codes)) + place)
    doc, pair = np.divmod(key, max(1, len(codes)))
    order = np.argsort(doc, kind="stable")
    ends = offsets(np.bincount(doc, minlength=groups.size)).astype(np.int32)
    pair, total = pair[order], np.bincount(where, times, len(key)).astype(np.int64)[order]
    pairs = pa.StructArray.from_arrays([pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()),
                                        pa.array(np.bincount(pair, minlength=len(codes)).astype(np.int64))],
                                       names=["a", "b", "docs"])
    return {"n_a": pa.array(np.diff(groups.a_starts)), "n_b": pa.array(np.diff(groups.b_starts)),
            "n_groups": pa.array(groups.per_doc(np.ones(len(groups.doc)))),
            "n_links": pa.array(groups.per_doc(groups.a_size * groups.b_size)),
            "groups_sha256": pa.array(groups.digests(), pa.string()),
            "batch": pa.array(np.full(groups.size, batch.column("row")[0].as_py())),
            "pair": lists(pair, ends), "times": pa.ListArray.from_arrays(pa.array(ends), pa.array(total)),
            "pairs": pa.ListArray.from_arrays(pa.array([0] + [len(codes)] * groups.size, pa.int32()), pairs)}


def link_counts(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Sizes of each document's alignment, and how common its links are in all documents.

    The links of a document are all pairs of an A and a B token between the same
    two cuts.  An id pair counts once for every document that links it.
    ``n_best`` is the number of links whose count no other partner of their A id
    exceeds, and ``count_sum`` the sum of the counts over all links.  Counts are
    taken per batch before they are added up, and travel back per batch, so that
    a pair found in every document is moved once for each batch only.  Repeated
    rows are documents of their own.  ``docs`` has to return the same rows in
    the same order whenever a task is repeated, as a table does.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    linked = write_stage(aligned_parts(rows, byte_level, pieces, ["id", "row"], "text", LINKED, linked_batch), "links")
    pairs = linked.where(F.size("pairs") > 0).select("batch", F.posexplode("pairs").alias("place", "p"))
    pairs = pairs.select("batch", "place", "p.a", "p.b", "p.docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    scored = pairs.join(counts, ["a", "b"]).select(F.col("batch").alias("of"), "place", "count", "best")
    sizes = ["id", "n_a", "n_b", "n_groups", "n_links"]

    def add_up(docs: pa.Table, scores: pa.Table) -> pa.Table:
        width = (max(scores["place"].to_pylist()) + 1) if len(scores) else 0
        count, best = np.zeros(width, np.int64), np.zeros(width, np.int64)
        place = scores["place"].to_numpy()
        count[place], best[place] = scores["count"].to_numpy(), scores["best"].to_numpy()
        docs = docs.combine_chunks()
        pair = pa.concat_arrays(docs["pair"].chunks).flatten().to_numpy()
        times = pa.concat_arrays(docs["times"].chunks).flatten().to_numpy()
        row = np.repeat(np.arange(len(docs)), docs["pair"].combine_chunks().value_lengths().to_numpy())
        sums = []
        for value in (best, count):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, row, value[pair] * times)
            sums.append(pa.array(total))
        return pa.table([*(docs[c] for c in sizes), *sums, docs["groups_sha256"]],
                        names=[*sizes, "n_best", "count_sum", "groups_sha256"])

    return (linked.select(*sizes, "groups_sha256", "batch", "pair", "times").groupBy("batch")
            .cogroup(scored.groupBy("of"))
            .applyInArrow(add_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string")
            .withColumnRenamed("id", id_col))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary of ``TOKENIZER_DIR`` align over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_counts(read_texts(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
