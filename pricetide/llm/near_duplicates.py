"""Near-duplicate documents by SetSketch registers, banded, estimated by likelihood and verified on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricetide.llm.arrow import Scratch, map_texts, read_texts, write_stage
from pricetide.llm.words import SPACED, hashed_words, mixed, shingle_hashes

SHINGLE_WORDS = 5
#: Two documents are linked when at least this share (in percent) of their united shingles is common.
MIN_SIMILARITY_PCT = 75

#: 32 bands of 4 registers: a pair at 75 % similarity shares no band with a chance of 5 in a million.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Registers are the exponents, to this base, of minima that are exponentially distributed with this rate.
BASE, RATE = 1.001, 20.0
LARGEST_REGISTER = 2**16 - 1

#: A pair goes unverified only if its registers are this many times (as a logarithm) likelier below the limit.
UNLIKELY = 9.0
#: Fewer equal registers than this occur in a pair at 75 % similarity with a chance of one in a billion.
LEAST_EQUAL = REGISTERS // 2
#: Classes of up to so many members are joined with themselves.
FEW = 8
#: Larger ones are dealt out in blocks of about so many members, and of so many shingles, at most.
BLOCK, BLOCK_SHINGLES = 4096, 2_000_000

#: Shingles that a task remembers while it verifies pairs.  Forgetting costs time, never correctness.
REMEMBERED = 4_000_000

_RNG = np.random.default_rng(7031)
_FACTORS = _RNG.integers(0, 2**31, REGISTERS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32)


def sketch_texts(texts: pa.Array) -> dict[str, pa.Array]:
    """Size, digest and registers of each text's set of shingles; a text without words has null for the last two."""
    sizes, digests, sketches = [], [], []
    for part in hashed_words(texts, SPACED):
        sets = [np.unique(shingle_hashes(part.hashes[a:b], SHINGLE_WORDS))
                for a, b in zip(part.first[:-1], part.first[1:])]
        sizes += map(len, sets)
        digests += [np.array([s.sum(dtype=np.uint64), mixed(~s).sum(dtype=np.uint64)]).tobytes() if len(s) else None
                    for s in sets]
        registers = iter(_registers([s for s in sets if len(s)]))
        sketches += [next(registers).tobytes() if len(s) else None for s in sets]
    return {"n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
            "sketch": pa.array(sketches, pa.binary())}


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set, none of them empty."""
    if not sets:
        return np.empty((0, REGISTERS), np.uint16)
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    smallest = np.empty((len(sets), REGISTERS))
    hashes = np.empty_like(low)
    for i in range(REGISTERS):
        np.multiply(low, _FACTORS[i], out=hashes)
        np.add(hashes, _SHIFTS[i], out=hashes)
        smallest[:, i] = np.minimum.reduceat(hashes, starts)
    minima = -np.log1p(-(smallest + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, LARGEST_REGISTER).astype(np.uint16)


_SIMILARITIES = np.linspace(0, 1, 101)


def likely_linked(greater: np.ndarray, smaller: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether pairs may reach the similarity limit, by the joint likelihood of their registers.

    ``greater`` and ``smaller`` count the registers in which the first set's value
    is above and below the second's; the sizes of the sets are known exactly.
    """
    possible = REGISTERS - greater - smaller >= LEAST_EQUAL
    possible[possible] = _likely(*(x[possible] for x in (greater, smaller, size_a, size_b)))
    return possible


def _likely(greater: np.ndarray, smaller: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = chance(share_a - share_b * _SIMILARITIES), chance(share_b - share_a * _SIMILARITIES)
    equal = np.maximum(1 - above - below, 1e-9)
    greater, smaller = greater[:, None], smaller[:, None]
    likelihood = greater * np.log(above) + smaller * np.log(below) + (REGISTERS - greater - smaller) * np.log(equal)
    possible = _SIMILARITIES <= np.minimum(share_a / share_b, share_b / share_a) + 1e-9
    likelihood = np.where(possible, likelihood, -np.inf)
    linked = likelihood[:, _SIMILARITIES >= MIN_SIMILARITY_PCT / 100 - 1e-9].max(axis=1)
    return linked >= likelihood.max(axis=1) - UNLIKELY


def _matrix(sketches) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS)


def likely_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose registers don't rule out a link."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"),
                                  F.col("n_shingles").alias(f"size_{x}"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                a, b = _matrix(f.sketch_a), _matrix(f.sketch_b)
                likely = likely_linked((a > b).sum(axis=1), (a < b).sum(axis=1), f.size_a.to_numpy(), f.size_b.to_numpy())
                yield f.loc[likely, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(run, "a long, b long")


def _shingles(text: str) -> np.ndarray:
    words = next(hashed_words(pa.array([text], pa.string()), SPACED)).hashes
    return np.unique(shingle_hashes(words, SHINGLE_WORDS))


def _linked(common: np.ndarray | int, size_a: int, size_b: np.ndarray | int) -> np.ndarray | bool:
    return 100 * common >= MIN_SIMILARITY_PCT * (size_a + size_b - common)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity limit; ``texts`` has node and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(*[batch.column(c) for c in ("a", "b", "text_a", "text_b")]):
                if held > REMEMBERED:
                    sets.clear()
                    held = 0
                own = []
                for node, text in ((a.as_py(), text_a), (b.as_py(), text_b)):
                    if node not in sets:
                        sets[node] = _shingles(text.as_py())
                        held += len(sets[node])
                    own.append(sets[node])
                common = len(np.intersect1d(*own, assume_unique=True))
                keep.append(_linked(common, *map(len, own)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, label) of all linked nodes; the label is the smallest node reachable.

    Every round takes the smallest label among the neighbours and then that
    label's own label, so chains shorten by half or more each time.  Rounds are
    written as tables, whose sizes are known: a checkpoint keeps the estimate of
    its joins, a product whose digits would triple with every round.
    """
    both = scratch.write(links.union(links.select("b", "a")).distinct())
    labels = scratch.write(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                           .select("node", F.least("node", "near").alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        own = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        stepped = scratch.write(lower.join(own, "label").select("node", F.least("label", "next").alias("label"), "old"))
        changed = stepped.where("label < old").limit(1).count()
        labels = stepped.select("node", "label")
        if not changed:
            return labels


def _opened(led: DataFrame, labels: DataFrame, share: DataFrame) -> DataFrame:
    """Members (class, node, label) of the classes that hold more than one label, with the numbers of blocks.

    A leader's class takes in all members of the leader's buckets, each once
    however many buckets it shares.  Members with the class's own label are
    settled, the others wait.  ``share`` gives the part of a block that a node fills.
    """
    of_leader = labels.withColumnsRenamed({"node": "leader", "label": "class"})
    members = (led.join(of_leader, "leader", "left").select("node", F.coalesce("class", "leader").alias("class")).distinct()
               .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).join(share, "node"))
    waiting = F.when(F.col("label") != F.col("class"), F.col("share")).otherwise(0.0)
    classes = (members.groupBy("class").agg(F.count("*").alias("n"), F.ceil(F.sum("share")).alias("blocks"),
                                            F.ceil(F.sum(waiting)).alias("asked"))
               .where("n > 1 and asked > 0"))
    return members.drop("share").join(classes, "class")


def _dealt(members: DataFrame, *columns: str) -> DataFrame:
    """Groups (class, i, j) of one block of waiting members, which ask, and one block of all members."""
    place = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    blocks = lambda name: F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
    role = lambda asks, i, j: F.struct(F.lit(asks).alias("asks"), i.alias("i"), j.alias("j"))
    asking = F.when(F.col("label") != F.col("class"), F.transform(blocks("blocks"), lambda j: role(True, place("asked"), j)))
    asked = F.transform(blocks("asked"), lambda i: role(False, i, place("blocks")))
    roles = F.concat(F.coalesce(asking, F.filter(asked, lambda _: F.lit(False))), asked)
    return (members.select("class", "node", "label", *columns, F.explode(roles).alias("at"))
            .select("class", "at.i", "at.j", "at.asks", "node", "label", *columns))


def _roles(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and labels of a group, and where its asking and its asked members are."""
    asks = group.column("asks").to_numpy()
    return group.column("node").to_numpy(), group.column("label").to_numpy().copy(), np.flatnonzero(asks), np.flatnonzero(~asks)


def _likeliest(group: pa.Table) -> pa.Table:
    """Members that may be linked across labels; the asking ones with the partner of most equal registers."""
    node, label, asking, asked = _roles(group)
    registers = _matrix(group.column("sketch").to_pylist())
    others, other_label = registers[asked], label[asked]
    possible = np.zeros(len(asked), bool)
    found, partner, most = [], [], []
    for k in asking:
        # Eight flags are added at a time: no byte of a sum exceeds the sixteenth of the registers it counts.
        equal = (others == registers[k]).view(np.uint64).sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 8).sum(axis=1)
        equal[other_label == label[k]] = 0
        open_to = equal >= LEAST_EQUAL
        if open_to.any():
            possible |= open_to
            best = equal.argmax()
            found.append(node[k])
            partner.append(node[asked[best]])
            most.append(equal[best])
    rest = node[asked[possible]]
    return pa.table({"leader": pa.array(np.full(len(found) + len(rest), group.column("class")[0].as_py()), pa.int64()),
                     "node": pa.array([*found, *rest], pa.int64()),
                     "partner": pa.array([*partner, *[None] * len(rest)], pa.int64()),
                     "same": pa.array([*most, *[None] * len(rest)], pa.int32())})


def _links_within(group: pa.Table) -> pa.Table:
    """Links on full sets that join the labels of one group; joined labels need no more.

    An index from shingles to members counts what an asking set has in common
    with all others at once.
    """
    node, label, asking, asked = _roles(group)
    a, b = [], []
    if len(asking) and len(asked):
        sets = [_shingles(text.as_py()) for text in group.column("text")]
        sizes = np.array([len(sets[m]) for m in asked])
        shingles = np.concatenate([sets[m] for m in asked])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(asked)), sizes)[order]
        for k in asking:
            low, high = np.searchsorted(shingles, sets[k], "left"), np.searchsorted(shingles, sets[k], "right")
            n = high - low
            having = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            common = np.bincount(having, minlength=len(asked))
            for other in asked[_linked(common, len(sets[k]), sizes)]:
                if label[other] != label[k]:
                    label[label == label[other]] = label[k]
                    a.append(node[k])
                    b.append(node[other])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def settle_classes(led: DataFrame, links: DataFrame, nodes: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Labels of all linked nodes once every possible link within a bucket is verified or needless.

    Small classes are joined with themselves.  In larger ones only members that
    wait for a link ask the others, block by block, so that a group has a bounded
    size.  Each one's likeliest partner comes first, which joins most; what then
    still waits is compared on full sets with all that may be linked to it.
    """
    labels = connected(links, scratch)
    members = scratch.write(_opened(led, labels, nodes.select("node", F.lit(1 / BLOCK).alias("share"))))

    few = members.where(F.col("n") <= FEW).select("class", "node", "label")
    pairs = (few.withColumnsRenamed({"node": "a", "label": "x"})
             .join(few.withColumnsRenamed({"node": "b", "label": "y"}), "class").where("a < b and x != y").select("a", "b"))
    many = members.where(F.col("n") > FEW).join(nodes.select("node", "sketch"), "node")
    near = scratch.write(_dealt(many, "sketch").groupBy("class", "i", "j").applyInArrow(
        _likeliest, "leader long, node long, partner long, same int"))
    best = (near.where("partner is not null").groupBy("node").agg(F.max_by("partner", "same").alias("partner"))
            .select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")))
    links = scratch.write(links.union(verified(likely_pairs(pairs.union(best).distinct(), nodes), texts)))
    labels = connected(links, scratch)

    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES)
    still = _opened(near.select("leader", "node"), labels, nodes.select("node", share.alias("share"))).join(texts, "node")
    last = scratch.write(_dealt(still, "text").groupBy("class", "i", "j").applyInArrow(_links_within, "a long, b long"))
    return connected(links.union(last), scratch) if last.limit(1).count() else labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near-duplicates of every document, over links of at least 75 % common shingles.

    A document's set holds its distinct runs of five words (A-Z lower-cased, parted
    by ASCII white space); a shorter text is one run.  One row per input row: id,
    ``n_shingles``, ``component_id`` as the smallest id reachable by links, and
    ``kept`` where that is the document's own.  Texts without words, null ones
    among them, have an empty set and are linked with nothing; documents without
    an id link others but never name a component.
    """
    return (_components(docs, id_col, text_col)
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _row_key(id_col: str, text_col: str) -> Column:
    """A digest of id and text: rows that share it are the same document landed twice."""
    own = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("-"))
    return F.md5(F.concat(own, F.lit(" "), F.coalesce(F.col(text_col), F.lit(""))))


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Key, id and n_shingles of every row, with its component's label and smallest id.

    Equal sets become one node first, so copies cost nothing further.  Every
    bucket of a band then compares its members with one of them, which settles
    most; members that links don't join yet are compared with all others.
    Texts without words have neither label nor component_id.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        _row_key(id_col, text_col).alias("key"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        rows = scratch.write(map_texts(plain, ["id", "key"], "text", "n_shingles long, digest binary, sketch binary",
                                       lambda: sketch_texts))
        first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "key"))
        nodes = scratch.write(rows.where("n_shingles > 0").groupBy("digest")
                              .agg(first.alias("first"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
                              .withColumn("node", F.monotonically_increasing_id()))

        width = 2 * BAND_REGISTERS
        banded = nodes.select("node", F.explode(F.array(*[
            F.xxhash64(F.lit(k), F.substring("sketch", 1 + k * width, width)) for k in range(BANDS)])).alias("bucket"))
        # The smallest node leads all of its buckets, so a group of copies meets the same few leaders in every band.
        leaders = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("leader")).where("n > 1")
        led = scratch.write(banded.join(leaders, "bucket").where("node != leader").select("leader", "node").distinct())

        wanted = led.select("node").union(led.select("leader")).distinct()
        texts = scratch.write(plain.select("key", "text").join(nodes.join(wanted, "node").select("node", "first.key"), "key")
                              .dropDuplicates(["key"]).select("node", "text"))
        links = scratch.write(verified(likely_pairs(led.toDF("a", "b"), nodes), texts))
        labels = settle_classes(led, links, nodes, texts, scratch)

        ids = nodes.select("node", "digest", "first.id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        named = ids.join(ids.groupBy("label").agg(F.min("id").alias("component_id")), "label")
        return write_stage(rows.select("key", "id", "n_shingles", "digest")
                           .join(named.select("digest", "label", "component_id"), "digest", "left").drop("digest"), "components")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each component, that of the smallest id; all columns stay.

    Rows are told apart by id and text together, so ids may be missing or
    repeated.  Every text without words stays.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "key"))
    key = "key"
    while key in docs.columns:
        key += "_"
    kept = (_components(docs, id_col, text_col).where("label is not null").groupBy("label").agg(first.alias("first"))
            .select(F.col("first.key").alias(key)))
    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    one_each = docs.where(has_words).withColumn(key, _row_key(id_col, text_col)).join(kept, key, "left_semi").dropDuplicates([key])
    return one_each.select(*docs.columns).union(docs.where(~has_words))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_texts(spark, tables_dir))
