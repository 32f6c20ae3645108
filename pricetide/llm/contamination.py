"""Benchmark passages in training texts, found with a suffix automaton of all test items."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import map_texts, read_texts, staged, strings
from pricetide.llm.words import ALPHANUMERIC, hashed_words

WINDOW_WORDS = 10

#: Items are handled in blocks of at most about this many characters (a longer item makes its own
#: block), so that one automaton always fits a task's memory; each block is one pass over the texts.
BLOCK_CHARS = 4_000_000

#: Words of a text as written: the same ones that hashing finds after lower-casing A-Z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class SuffixAutomaton:
    """Generalised suffix automaton over word sequences, one state per class of substrings."""

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.size = [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extended(state, word)
        # Items by the state that their windows end in; a short item is one window of its own length.
        self.ending: dict[int, set[tuple[int, int]]] = {}
        for i, words in enumerate(items):
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    at = state
                    while self.size[self.link[at]] >= window:
                        at = self.link[at]
                    self.ending.setdefault(at, set()).add((window, i))
            if 0 < len(words) < window:
                self.ending.setdefault(state, set()).add((len(words), i))
        self.found: dict[tuple[int, int], tuple[int, frozenset[int]]] = {}

    def _extended(self, last: int, word: int) -> int:
        """State of the sequence ``last`` followed by ``word``, made when it is new."""
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.size[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            known = self.next[at][word]
            self.link[new] = known if self.size[known] == self.size[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, following: dict[int, int], size: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.size.append(size)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Part the shorter substrings of ``known``, which now end in more places, into a state."""
        shorter = self._state(dict(self.next[known]), self.size[at] + 1)
        self.link[shorter] = self.link[known]
        self.link[known] = shorter
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, frozenset[int]]]:
        """(end, length, items) wherever a window ends, with the longest one's length."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
                length, items = self._ending_at(state, min(matched, self.size[state]))
                if length:
                    yield end, length, items

    def _ending_at(self, state: int, matched: int) -> tuple[int, frozenset[int]]:
        key = (state, min(matched, self.window))
        if key not in self.found:
            every: set[tuple[int, int]] = set()
            while state > 0:
                every |= {x for x in self.ending.get(state, ()) if x[0] <= matched}
                state = self.link[state]
            self.found[key] = max((n for n, _ in every), default=0), frozenset(i for _, i in every)
        return self.found[key]


def _words(texts: list[str]) -> list[np.ndarray]:
    out = []
    for part in hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC):
        out += [part.hashes[a:b] for a, b in zip(part.first[:-1], part.first[1:])]
    return out


class Matcher:
    """Hit words and items of texts against one block of items."""

    def __init__(self, ids: list[str | None], texts: list[str], window: int):
        items = _words(texts)
        self.ids = ids
        self.vocabulary = np.unique(np.concatenate([*items, np.empty(0, np.uint64)]))
        self.shortest = min([min(len(w), window) for w in items if len(w)], default=0)
        self.automaton = SuffixAutomaton([np.searchsorted(self.vocabulary, w).tolist() for w in items], window)

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        n_words, hits, items = [], [], []
        for part in hashed_words(texts, ALPHANUMERIC):
            n_words += np.diff(part.first).tolist()
            own_hits: list[set[int]] = [set() for _ in part.first[1:]]
            own_items: list[set[int]] = [set() for _ in part.first[1:]]
            for row, start, words in self._runs(part.hashes, part.first):
                for end, length, found in self.automaton.windows(words):
                    own_hits[row].update(range(start + end - length, start + end))
                    own_items[row] |= found
            hits += map(sorted, own_hits)
            items += [sorted({self.ids[i] for i in own} - {None}) for own in own_items]
        return {"n_words": pa.array(n_words, pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string()))}

    def _runs(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(row, place of the first word, word ids) of runs of item words as long as the shortest window.

        A word that no item has ends every match, so the automaton need not see the rest.
        """
        if not len(hashes) or not self.shortest:
            return
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == hashes
        opens = np.zeros(len(hashes) + 1, bool)
        opens[first] = True
        starts = np.flatnonzero(known & (opens[:-1] | ~np.concatenate(([False], known[:-1]))))
        ends = np.flatnonzero(known & (opens[1:] | ~np.concatenate((known[1:], [False])))) + 1
        long = ends - starts >= self.shortest
        rows = np.searchsorted(first, starts[long], "right") - 1
        for row, start, end in zip(rows.tolist(), starts[long].tolist(), ends[long].tolist()):
            yield row, start - int(first[row]), ids[start:end].tolist()


def match_items(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
                item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Columns ``keep`` of every row with ``n_words``, ``hits`` and ``items`` of its whole text.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.
    ``hits`` are the places (from 0) of words inside an occurrence of a window,
    which is ``window`` consecutive words of an item, or a shorter item whole;
    ``items`` are the ids of items with such a window, as strings.  A null text has no words; items
    without words match nothing, those without an id hit words but are not listed, repeated items count once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    rows, parts = docs.select(*keep, F.col(text_col).alias("_text")), []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        carried = keep + [c for n in range(b) for c in (f"_hits{n}", f"_items{n}")] + ["_text"] * (b + 1 < blocks)
        ids, texts = [r.id for r in block], [r.text for r in block]
        rows = map_texts(rows, carried, "_text", "n_words long, hits array<int>, items array<string>",
                         lambda ids=ids, texts=texts: Matcher(ids, texts, window))
        rows = rows.withColumnsRenamed({"hits": f"_hits{b}", "items": f"_items{b}"})
        parts.append(b)
        if b + 1 < blocks:
            rows = staged(rows)
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"_{name}{b}") for b in parts]))))
    return rows.select(*keep, "n_words", union("hits").alias("hits"), union("items").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How much of every text lies inside benchmark windows, and of which items.

    One row per input row: id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    over the sorted item ids joined by commas, ``contaminated`` and the ids
    themselves as ``items``.  Without any item nothing is hit.
    """
    return match_items(docs, benchmark, [id_col]).select(
        id_col, "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "items")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                         max_coverage: float = 0.5) -> DataFrame:
    """The rows with matched passages cut from their texts; rows covered beyond ``max_coverage`` go.

    Coverage is the share of a text's words inside windows.  Other columns and
    texts without a match stay as they are.
    """
    whole = docs.select(F.struct("*").alias("_row"), text_col)
    found = match_items(whole, benchmark, ["_row"], text_col)
    kept = found.where(F.size("hits") <= F.lit(max_coverage) * F.col("n_words"))

    @F.pandas_udf("string")
    def cut(texts, hits):
        return texts.combine(hits, lambda text, own: cut_words(text, own) if len(own) else text)

    return (kept.select("_row.*", F.col("hits").alias("_hits"))
            .withColumn(text_col, cut(text_col, "_hits")).drop("_hits"))


def cut_words(text: str, hits: np.ndarray) -> str:
    """The text without its words at the given places and what stands between neighbours among them."""
    places = [m.span() for m in WORD.finditer(text)]
    hits = np.asarray(hits)
    breaks = np.flatnonzero(np.diff(hits) > 1)
    at, parts = 0, []
    for first, last in zip(hits[np.concatenate(([0], breaks + 1))], hits[np.concatenate((breaks, [-1]))]):
        parts.append(text[at:places[first][0]])
        at = places[last][1]
    return "".join(parts) + text[at:]


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))
