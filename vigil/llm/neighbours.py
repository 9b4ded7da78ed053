"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids fitted to a bounded sample divide the vectors into posting lists; a
vector near a boundary is put into several.  Vectors and queries find their
lists through an in-memory graph of the centroids.  A query searches all lists
whose distance is within a ratio of the nearest one's.  The ratio that a table
needs is measured: the true neighbours of some queries are found by comparing
them with every vector.

A query's nearest lists come first.  From all others only candidates are kept
that beat the ``k``-th best found there, so results don't pile up with the
number of lists.  Long lists are searched in blocks, so that no task depends on
how evenly the vectors fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.tables import bounded_sample, stored
from vigil.session import load_table

BLOCK = 4096
#: Lists that every query searches, before the others.
NEAREST = 4


def _rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class CentroidGraph:
    """Centroids and links to near ones; searched greedily with a beam.

    Vectors get one more coordinate that gives them all the norm ``radius``;
    queries get 0 there.  The nearest vector is then the one with the largest
    inner product.
    """

    def __init__(self, sample: np.ndarray, centroids: int, radius: float, links: int = 24, rounds: int = 12):
        self.radius = radius
        x = self.lift(sample)
        self.points = x[np.random.default_rng(3).permutation(len(x))[:centroids]]
        for _ in range(rounds):
            nearest = self._distances(x, self.points).argmin(1)
            sums = np.zeros_like(self.points)
            np.add.at(sums, nearest, x)
            held = np.bincount(nearest, minlength=len(sums))
            self.points = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], self.points)
        near = self._distances(self.points, self.points).argsort(1, kind="stable")
        far = np.random.default_rng(4).integers(0, len(near), (len(near), 4))  # a few long links keep the graph connected
        self.links = np.concatenate([near[:, 1 : links + 1], far], 1)

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], 1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """From each query to all centroids."""
        return np.sqrt(self._distances(self.ask(queries), self.points))

    @staticmethod
    def ask(queries: np.ndarray) -> np.ndarray:
        return np.concatenate([queries, np.zeros((len(queries), 1))], 1)

    def within(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Lists for each query, nearest first, and which of them lie within ``ratio`` of the nearest one's distance."""
        beam = 32
        while True:
            lists, far = self.search(self.ask(queries), beam)
            inside = np.isfinite(far) & (far <= far[:, :1] * ratio**2)
            if beam >= len(self.points) or not inside[:, -1].any():
                return lists, inside
            beam *= 2

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest centroids found for each query and their squared distances, nearest first."""
        n, beam = len(queries), min(beam, len(self.points))
        rows = np.arange(n)[:, None]
        found = np.tile(np.linspace(0, len(self.points) - 1, beam).astype(int), (n, 1))
        distance = lambda c: np.maximum(((self.points[c] - queries[:, None]) ** 2).sum(2), 0)
        seen, opened = np.zeros((n, len(self.points)), bool), np.zeros((n, len(self.points)), bool)
        seen[rows, found] = True
        far = distance(found)
        while True:
            order = far.argsort(1, kind="stable")[:, :beam]
            found, far = found[rows, order], far[rows, order]
            closed = ~opened[rows, found] & np.isfinite(far)
            if not closed.any():
                return found, far
            nearest = found[np.arange(n), closed.argmax(1)]
            opened[np.arange(n), nearest] = True
            new = self.links[nearest]
            apart = np.where(seen[rows, new] | ~closed.any(1)[:, None], np.inf, distance(new))
            seen[rows, new] = True
            found, far = np.concatenate([found, new], 1), np.concatenate([far, apart], 1)


def _in_lists(part: pa.RecordBatch, row: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    taken = part.take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int64)), *taken.columns], ["list", *part.schema.names])


def _assign(graph: CentroidGraph, beam: int, ratio: float, most: int):
    """(list, vec_id, vector) for each list within ``ratio`` of the nearest one's distance, but ``most`` lists at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                lists, far = graph.search(graph.lift(_rows(part.column("vector"))), beam)
                place = np.arange(far.shape[1])
                row, place = np.nonzero(np.isfinite(far) & (place < most) & ((far <= far[:, :1] * ratio**2) | (place < 1)))
                yield _in_lists(part, row, lists[row, place])

    return run


def _ask(graph: CentroidGraph, ratio: float):
    """(list, vec_id, vector, place) for the lists that each query searches, the nearest in place 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                lists, inside = graph.within(_rows(part.column("vector")), ratio)
                row, place = np.nonzero(inside | (np.arange(lists.shape[1]) < NEAREST))
                found = _in_lists(part, row, lists[row, place])
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(place)], [*found.schema.names, "place"])

    return run


def _compare_all(ids: np.ndarray, queries: np.ndarray, k: int):
    """(query_id, vec_id, score) of the ``k`` best vectors of each batch for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, scores = batch.column("vec_id").to_numpy(), queries @ _rows(batch.column("vector")).T
            scores[ids[:, None] == own] = -np.inf
            best = np.lexsort((np.broadcast_to(own, scores.shape), -scores), axis=1)[:, :k]
            columns = [np.repeat(ids, best.shape[1]), own[best].ravel(), np.take_along_axis(scores, best, 1).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _ratio_needed(graph: CentroidGraph, vectors: DataFrame, postings: DataFrame, queries: DataFrame, k: int, recall: float) -> float:
    """Ratio of distances within which the lists hold the share ``recall`` of the true neighbours, measured on some 200 queries."""
    some = bounded_sample(queries, 200, "vec_id").collect() or queries.take(1)
    if not some:
        return 1.0
    ids, asked = np.array([r["vec_id"] for r in some]), np.array([r["vector"] for r in some])
    found = vectors.mapInArrow(_compare_all(ids, asked, k), "query_id long, vec_id long, score double").where("score > double('-inf')")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    held = postings.select("vec_id", "list").join(F.broadcast(true), "vec_id").groupBy("query_id", "vec_id").agg(F.collect_list("list").alias("lists"))
    far = graph.distances(asked)
    ratios = dict(zip(ids.tolist(), far / np.maximum(far.min(1, keepdims=True), 1e-300)))
    needed = np.sort([ratios[r["query_id"]][r["lists"]].min() for r in held.collect()])
    return float(needed[int(np.ceil(recall * len(needed))) - 1]) * (1 + 1e-9) if len(needed) else 1.0


def _search(k: int):
    """The ``k`` best candidates of each query in each cell that reach the query's ``least`` score; a cell's queries arrive before its candidates."""

    def best(queries: list, candidates: list) -> pa.RecordBatch:
        out = [[], [], []]
        if queries and candidates:
            ids, vectors = np.array([c[0] for c in candidates]), np.array([c[1] for c in candidates], float)
            for i in range(0, len(queries), 256):
                some = queries[i : i + 256]
                rough = np.array([q[1] for q in some], float) @ vectors.T
                for (query, vector, least), scores in zip(some, rough):
                    scores[ids == query] = -np.inf
                    least = max(least, np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
                    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.isfinite(scores))
                    exact = (vectors[near] * np.array(vector, float)).sum(1)
                    order = np.lexsort((ids[near], -exact))[:k]
                    out[0] += [query] * len(order)
                    out[1] += ids[near][order].tolist()
                    out[2] += exact[order].tolist()
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, queries, candidates = None, [], []
        for batch in batches:
            vectors = _rows(batch.column("vector"))
            for c, candidate, vec_id, least, vector in zip(*(batch.column(n).to_pylist() for n in ("cell", "candidate", "vec_id", "least")), vectors):
                if c != cell:
                    yield best(queries, candidates)
                    cell, queries, candidates = c, [], []
                (candidates if candidate else queries).append((vec_id, vector, least))
        yield best(queries, candidates)

    return run


def _first_copies(vectors: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest ids of each distinct vector: no more can be among the nearest, as ties go to smaller ids."""
    same = vectors.withColumn("same", F.xxhash64("vector"))
    for keys in (["same", F.pmod(F.xxhash64("vec_id"), F.lit(64))], ["same"]):
        same = same.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("n") <= most)
    return same.drop("same", "n")


def _search_lists(postings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of the best candidates in all lists that the queries (list, vec_id, vector, least) name."""
    sizes = [t.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)) for t, name in ((postings, "c"), (queries, "q"))]
    lists = sizes[0].join(sizes[1], "list")  # a row per centroid
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = postings.withColumn("least", F.lit(None).cast("double")).join(lists, "list").withColumn("x", own(F.col("c"))).withColumn("y", every("q"))
    asked = queries.join(lists, "list").withColumn("x", every("c")).withColumn("y", own(F.col("q")))
    columns = lambda candidate: [F.xxhash64("list", "x", "y").alias("cell"), F.lit(candidate).alias("candidate"), "vec_id", "least", "vector"]
    cells = dealt.select(*columns(True)).union(asked.select(*columns(False))).repartition("cell").sortWithinPartitions("cell", "candidate")
    return cells.mapInArrow(_search(k), "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, sample: int = 20_000, most_lists: int = 2_048, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest vectors found for each row that meets the SQL condition ``is_query``.

    ``vectors`` has the columns vec_id and embedding.  Returns query_id, rank
    (from 1), vec_id and score, the inner product in double precision; ties go
    to the smaller vec_id and a query never finds itself.  Rows without an id,
    and vectors that are null, zero, of an unusual length or hold a null or
    non-finite number take no part.  A repeated vec_id counts once, with the
    least of its vectors.

    The centroids come from about ``sample`` vectors and number ``most_lists``
    at most; every vector is indexed.  Queries search as far as it takes to
    find the share ``recall`` of the true neighbours of a sample of them; one
    that finds fewer than ``k`` searches every list.
    """
    whole = "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    usable = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (sizes["n"] if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = stored(usable, "vectors")
    n = sizes["count"] if sizes else 0
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    radius = usable.select(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))).first()[0] ** 0.5
    fitted = np.array([r[0] for r in bounded_sample(usable, sample, "vec_id").select("vector").collect()] or [usable.first()["vector"]])
    graph = CentroidGraph(fitted, int(min(most_lists, max(1, n**0.5))), radius)

    schema_in = "list long, vec_id long, vector array<double>"
    postings = stored(_first_copies(usable, k + 1).mapInArrow(_assign(graph, 16, 1.1, 4), schema_in), "postings")
    queries = usable.where(is_query)
    ratio = _ratio_needed(graph, usable, postings, queries, k, recall)
    asked = stored(queries.mapInArrow(_ask(graph, ratio), f"{schema_in}, place long"), "queries")
    anything = F.lit(float("-inf"))
    near = asked.where(F.col("place") < NEAREST).drop("place").withColumn("least", anything)
    first = stored(_search_lists(postings, near, k), "nearest-lists")
    reached = F.try_element_at(F.sort_array(F.collect_list("score"), asc=False), F.lit(k))  # of k rows per nearest list
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.coalesce(reached, anything).alias("least"))
    further = asked.where(F.col("place") >= NEAREST).drop("place").join(bounds, "vec_id", "left").fillna(float("-inf"), "least")
    found = stored(first.union(_search_lists(postings, further.select("list", "vec_id", "vector", "least"), k)).dropDuplicates(["query_id", "vec_id"]), "neighbours")

    counts = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"))
    short = queries.join(counts, "vec_id", "left").where(F.coalesce("n", F.lit(0)) < min(k, n - 1)).select("vec_id", "vector")
    if not short.isEmpty():
        lists = F.explode(F.sequence(F.lit(0), F.lit(len(graph.points) - 1))).cast("long")
        everywhere = short.select(lists.alias("list"), "vec_id", "vector", anything.alias("least"))
        found = found.union(_search_lists(postings, everywhere, k)).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(load_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")
