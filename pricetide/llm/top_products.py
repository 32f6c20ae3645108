"""Exact search for the largest inner products, over candidates in buckets of similar length.

A product is the two lengths times a cosine, so the k-th best score that a
query already has, divided by its length and by the greatest length in a
bucket, is the cosine that a vector of this bucket must reach.  Above 1 the
bucket holds nothing for the query, and neither does any bucket of shorter
vectors.  Below it, a vector is left out if its length or one coordinate of its
direction rules the cosine out; what remains is multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pricetide.llm.arrow import write_stage
from pricetide.sources.tables import table_path

#: The longest vectors, which every query meets first to get a threshold; they are sent to all tasks.
HEAD_ROWS = 4_096
#: Queries that one task holds, and the parts into which the candidates of such a block are dealt.
BLOCK_QUERIES = 200_000
SLICES = 8
BUCKET_ROWS = 4_096
#: From this local cosine on, coordinates rule out more vectors than lengths do.
COORDINATE_COSINE = 0.9
#: Scores computed at once: bounds the memory of a product.
PRODUCT_CELLS = 4 << 20
#: Bounds are compared with this relative slack, so rounding never rules out a vector.
SLACK = 1e-9
#: Longer vectors could have products beyond a long.
MAX_LENGTH = 2.0 ** 31

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list column as a matrix; missing trailing components are 0, those beyond ``width`` are cut."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    most = int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), max(most, width or 0)))
    if len(flat) == most * len(sizes):
        rows[:, :most] = flat.reshape(len(sizes), most)
    else:
        row = np.repeat(np.arange(len(sizes)), sizes)
        rows[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return rows if width is None else rows[:, :width]


def products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Exact integer products of integer rows, none of which exceeds ``bound``."""
    if bound < 2 ** 24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if bound < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class Searcher:
    """A block of queries with the best scores each has so far; buckets come longest vectors first."""

    def __init__(self, k: int, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, floor_id: np.ndarray):
        self.k, self.ids, self.queries = k, ids, queries
        self.lengths = np.linalg.norm(queries, axis=1)
        self.floor, self.floor_id = floor.copy(), floor_id.copy()
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), NO_ID)

    def cosines(self, length: float) -> np.ndarray:
        """The cosine that a vector of this length must reach, per query; 0 where any vector may count."""
        reach = self.lengths * length
        floor = np.maximum(self.floor, 0).astype(np.float64)
        return np.divide(floor, reach, out=np.where(floor > 0, np.inf, 0.0), where=reach > 0) * (1 - SLACK)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a bucket of vectors."""
        if not len(ids) or not len(self.ids):
            return
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        cosines = self.cosines(lengths[0])
        open_ = cosines <= 1
        by_coordinate = np.flatnonzero(open_ & (cosines >= COORDINATE_COSINE))
        by_length = np.flatnonzero(open_ & (cosines < COORDINATE_COSINE))
        by_length = by_length[np.argsort(cosines[by_length])]
        step = max(1, PRODUCT_CELLS // len(ids))
        for at in range(0, len(by_length), step):
            block = by_length[at:at + step]
            # The bucket is sorted, so those long enough for the least demanding query come first.
            least = cosines[block[0]] * lengths[0]
            self.verify(block, ids, vectors, lengths, slice(0, int(np.count_nonzero(lengths >= least))))
        if len(by_coordinate):
            directions = vectors / np.maximum(lengths, 1e-300)[:, None]
            sorted_by: dict[int, np.ndarray] = {}
            for q in by_coordinate:
                unit = self.queries[q] / self.lengths[q]
                axis = int(np.argmax(np.abs(unit)))
                if axis not in sorted_by:
                    sorted_by[axis] = np.argsort(directions[:, axis], kind="stable")
                middle = unit[axis] * cosines[q]
                spread = np.sqrt(max(0.0, 1 - cosines[q] ** 2) * max(0.0, 1 - unit[axis] ** 2)) + 1e-7
                # A cosine above the one asked for moves the middle towards the query's own coordinate.
                low, high = middle - spread, middle + spread
                if unit[axis] >= cosines[q]:
                    high = 1.0
                elif unit[axis] <= -cosines[q]:
                    low = -1.0
                lo, hi = np.searchsorted(directions[sorted_by[axis], axis], [low - 1e-7, high + 1e-7])
                self.verify(np.array([q]), ids, vectors, lengths, np.sort(sorted_by[axis][lo:hi]))

    def verify(self, block: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, rows) -> None:
        """Multiply what pruning left, and merge what beats the queries' thresholds into their best."""
        ids, vectors = ids[rows], vectors[rows]
        if not len(ids):
            return
        scores = products(self.queries[block], vectors, float(self.lengths[block].max() * lengths[0]) + 1)
        floor = self.floor[block, None]
        passed = (scores > floor) | ((scores == floor) & (ids <= self.floor_id[block, None]))
        passed &= ids != self.ids[block, None]
        q, c = np.nonzero(passed)
        if not len(q):
            return
        hit = np.unique(q)
        rows = block[hit]
        row = np.concatenate([np.repeat(np.arange(len(hit)), self.k), np.searchsorted(hit, q)])
        score = np.concatenate([self.scores[rows].ravel(), scores[q, c]])
        found = np.concatenate([self.found[rows].ravel(), ids[c]])
        order = np.lexsort((found, ~score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = order[place < self.k]
        self.scores[rows] = score[best].reshape(len(hit), self.k)
        self.found[rows] = found[best].reshape(len(hit), self.k)
        last, last_id = self.scores[rows, -1], self.found[rows, -1]
        better = (last > self.floor[rows]) | ((last == self.floor[rows]) & (last_id < self.floor_id[rows]))
        self.floor[rows] = np.where(better, last, self.floor[rows])
        self.floor_id[rows] = np.where(better, last_id, self.floor_id[rows])


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id``, ``v`` (each component times ``scale``, rounded down) and ``length`` of the vectors that take part."""
    raw = F.col(f"`{vector_col}`").cast("array<double>")
    whole = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < F.lit(MAX_LENGTH)))
    return (vectors.where(F.col(f"`{id_col}`").isNotNull() & raw.isNotNull() & whole)
            .select(F.col(f"`{id_col}`").cast("long").alias("id"),
                    F.transform(raw, lambda x: F.floor(x * scale).cast("int")).alias("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
            .where(F.col("length") < MAX_LENGTH))


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the largest products for each row that ``is_query`` (over ``id``) selects.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller id,
    and fewer than ``k`` rows are returned if there are no more.  Every row
    except those under the query's own id is a candidate.  A row takes no part
    without an id or a vector, with a null or non-finite component, or if it is
    so long that products could exceed a long.  Vectors of different widths are
    compared over their common components.  A repeated row counts each time, as
    a candidate and as a query.
    """
    rows = write_stage(integer_vectors(vectors, id_col, vector_col, scale)
                       .withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = write_stage(with_thresholds(rows.where(is_query), rows, k), "queries")
    blocks = query_blocks(queries)
    found = search_blocks(rows, queries, blocks, k)
    best = Window.partitionBy("row", "query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def with_thresholds(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Queries with their k-th best score (``floor``) and its id among the longest vectors of all.

    ``need`` is the least length that a vector must have to reach this score.
    """
    head = rows.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).select("id", "v").toArrow().combine_chunks()
    head_ids, head_rows = head["id"].to_numpy(), matrix(head["v"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                none = np.full(batch.num_rows, NO_SCORE)
                own = matrix(batch.column("v"), head_rows.shape[1])
                searcher = Searcher(k, batch.column("id").to_numpy(), own, none, np.full(batch.num_rows, NO_ID))
                searcher.offer(head_ids, head_rows)
                yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(searcher.floor), pa.array(searcher.floor_id)],
                                                 names=batch.schema.names + ["floor", "floor_id"])

    made = queries.mapInArrow(run, "id long, v array<int>, length double, row long, floor long, floor_id long")
    reach = F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") / F.col("length") * (1 - SLACK))
    return made.withColumn("need", F.coalesce(reach, F.lit(0.0)))


def query_blocks(queries: DataFrame) -> list[float]:
    """The least ``need`` of each block; queries of like needs share one, so short vectors visit few blocks."""
    count = -(-queries.count() // BLOCK_QUERIES)
    if count <= 1:
        return [0.0]
    cuts = queries.approxQuantile("need", [i / count for i in range(1, count)], 0.1 / count)
    return [0.0, *cuts]


def search_blocks(rows: DataFrame, queries: DataFrame, blocks: list[float], k: int) -> DataFrame:
    """The best of each slice of candidates for each query, every block of queries with every slice long enough.

    A task reads the queries of a block, then a slice of the candidates by
    descending length.  Its memory holds the block and one bucket.
    """
    needs = F.array(*[F.lit(b) for b in blocks])
    fitting = F.size(F.filter(needs, lambda b: b <= F.col("need")))
    # Bounds repeat where many queries have one need; these queries are dealt over the blocks of that bound.
    alike = F.size(F.filter(needs, lambda b: b == F.element_at(needs, fitting)))
    block = fitting - 1 - F.pmod(F.xxhash64("row"), alike).cast("int")
    asking = (queries.withColumn("block", block)
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
              .select("block", "slice", F.lit(0).alias("kind"), "length", "id", "row", "v", "floor", "floor_id"))
    offered = (rows.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(SLICES)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.size(F.filter(needs, lambda b: b <= F.col("length"))) - 1)))
               .select("block", "slice", F.lit(1).alias("kind"), "length", "id", "row", "v",
                       F.lit(None).cast("long").alias("floor"), F.lit(None).cast("long").alias("floor_id")))
    cells = (asking.unionByName(offered).repartition("block", "slice")
             .sortWithinPartitions("block", "slice", "kind", F.desc("length")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = Cell(k)
        for batch in batches:
            key = batch.column("block").to_numpy().astype(np.int64) * SLICES + batch.column("slice").to_numpy()
            ends = [*(np.flatnonzero(np.diff(key)) + 1), batch.num_rows] if batch.num_rows else []
            start = 0
            for end in map(int, ends):
                if cell.key != key[start]:
                    yield from cell.results()
                    cell = Cell(k, key[start])
                cell.add(batch.slice(start, end - start))
                start = end
        yield from cell.results()

    return cells.mapInArrow(run, "row long, query_id long, vec_id long, score long")


class Cell:
    """One block of queries and one slice of candidates, as their sorted rows arrive."""

    def __init__(self, k: int, key: int | None = None):
        self.k, self.key = k, key
        self.asking: list[pa.RecordBatch] = []
        self.waiting: list[pa.RecordBatch] = []
        self.searcher: Searcher | None = None

    def add(self, batch: pa.RecordBatch) -> None:
        n = int(np.count_nonzero(batch.column("kind").to_numpy() == 0))
        if n:
            self.asking.append(batch.slice(0, n))
        if n < batch.num_rows:
            self.waiting.append(batch.slice(n))
            if sum(b.num_rows for b in self.waiting) >= BUCKET_ROWS:
                self.flush()

    def flush(self) -> None:
        if self.waiting and self.asking:
            if self.searcher is None:
                table = pa.Table.from_batches(self.asking).combine_chunks()
                self.rows = table["row"].to_numpy()
                own = matrix(table["v"].combine_chunks())
                self.searcher = Searcher(self.k, table["id"].to_numpy(), own, table["floor"].to_numpy(),
                                         table["floor_id"].to_numpy())
            table = pa.Table.from_batches(self.waiting).combine_chunks()
            self.searcher.offer(table["id"].to_numpy(), matrix(table["v"].combine_chunks(), self.searcher.queries.shape[1]))
        self.waiting = []

    def results(self) -> Iterator[pa.RecordBatch]:
        self.flush()
        if self.searcher is not None:
            q, place = np.nonzero(self.searcher.scores > NO_SCORE)
            for at in range(0, len(q), 100_000):
                some, where = q[at:at + 100_000], place[at:at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(self.rows[some]), pa.array(self.searcher.ids[some]),
                     pa.array(self.searcher.found[some, where]), pa.array(self.searcher.scores[some, where])],
                    names=["row", "query_id", "vec_id", "score"])


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return top_products(spark.read.parquet(table_path(tables_dir, "embeddings")), F.pmod("id", F.lit(20)) == 0, 20)
