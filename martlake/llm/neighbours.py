"""Nearest neighbours by inner product: inverted lists scanned a few dimensions at a time.

Vectors are assigned to the nearest of some hundred centres, and a query looks
only into the lists of the centres closest to it.  Inside a list the vectors are
rotated at random, so any few of their dimensions are a fair sample of all.  The
scan goes through blocks of columns; after each block a hypothesis test compares
the distance seen so far, scaled up to all dimensions, with the worst neighbour
kept, and gives up the candidates that are almost surely farther.  Those that
remain are scored exactly.

Inner products become distances by one more component, which brings all vectors to
the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = 16  # columns between two tests
DOUBT = 2.1  # how far an estimate must lie beyond the bound, in its standard errors


@dataclass
class ListIndex:
    """Centres of the lists, the longest vector's length, and the size of each list."""

    centres: np.ndarray
    longest: float
    sizes: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        return self.distances(lengthened(vectors, self.longest)).argmin(axis=1)

    def probes(self, queries: np.ndarray, lists: int, rows: int) -> list[np.ndarray]:
        """The nearest ``lists`` lists of each query, more if they hold fewer than ``rows`` vectors."""
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        scaled = np.hstack([queries / length * self.longest, np.zeros_like(length)])
        order = self.distances(scaled).argsort(axis=1)
        enough = (np.cumsum(self.sizes[order], axis=1) < rows).sum(axis=1) + 1
        return [o[:max(lists, n)] for o, n in zip(order, enough)]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    missing = np.maximum(longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0)
    return np.hstack([vectors, np.sqrt(missing)])


def fit_centres(vectors: np.ndarray, lists: int, longest: float, rounds: int = 8, seed: int = 0) -> ListIndex:
    """Centres of ``lists`` clusters of a sample."""
    data = lengthened(vectors, longest)
    chosen = np.random.default_rng(seed).choice(len(data), min(lists, len(data)), replace=False)
    index = ListIndex(data[chosen].copy(), longest)
    for _ in range(rounds):
        near = index.distances(data).argmin(axis=1)
        count = np.bincount(near, minlength=len(index.centres))
        for k in np.flatnonzero(count):
            index.centres[k] = data[near == k].mean(axis=0)
    return index


def scan_list(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` largest inner products of each query within one list: query, ids, scores.

    Of equal products the smaller ids come first.  A query isn't its own neighbour.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    length = np.linalg.norm(vectors, axis=1).max()
    size = vectors.shape[1] + 1
    rotation = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    turned = (lengthened(vectors, length) @ rotation).astype(np.float32)
    asked = (np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True) * length, np.zeros((len(queries), 1))]) @ rotation).astype(np.float32)
    columns = [np.ascontiguousarray(turned[:, a:a + STEP]) for a in range(0, size, STEP)]
    squares = [(c**2).sum(axis=1) for c in columns]
    rounding = 1e-5 * length**2  # of distances in single precision
    for query_id, query, point in zip(query_ids, queries, asked):
        left = np.flatnonzero(ids != query_id)
        if len(left) > k:
            partial = (squares[0] - 2 * (columns[0] @ point[:STEP]) + (point[:STEP] ** 2).sum())[left]
            first = left[np.argpartition(partial, k - 1)[:k]]
            bound = ((turned[first] - point) ** 2).sum(axis=1).max()
            for b in range(1, len(columns) + 1):
                seen = min(b * STEP, size)
                limit = bound * (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / size if seen < size else min(bound, np.partition(partial, k - 1)[k - 1] if len(partial) >= k else bound)
                keep = partial <= limit + rounding
                left, partial = left[keep], partial[keep]
                if b < len(columns):
                    own = point[b * STEP:(b + 1) * STEP]
                    # A product with the whole block is faster than picking out most of its rows.
                    products = (columns[b] @ own)[left] if 8 * len(left) > len(ids) else columns[b][left] @ own
                    partial = partial + squares[b][left] - 2 * products + own @ own
            kept = np.zeros(len(ids), bool)
            kept[left] = kept[first] = True
            left = np.flatnonzero(kept)
        score = (vectors[left] * query).sum(axis=1)
        best = np.lexsort((ids[left], -score))[:k]
        yield query_id, ids[left][best], score[best]


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, probes: float = 0.75, sample: int = 20_000,
            block: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product.
    Ties go to the smaller ``vec_id``.  Unusable vectors take no part, nor do those
    whose number of components isn't the most frequent one.  ``probes`` is the share
    of the lists that a query looks into.  The centres are fitted on about ``sample``
    rows, which bounds what reaches Spark's driver; every row is indexed.  Lists are
    cut into blocks of ``block`` vectors and queries, so a hot list is shared out.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")).where(usable(F.col("v")))
    widths = rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return empty
    rows = rows.where(F.size("v") == widths["width"])
    longest = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    share = min(1.0, sample / widths["n"])
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(1, int(share * (1 << 20)))).select("v").toArrow()
    data = _matrix(chosen["v"].combine_chunks()) if chosen.num_rows else np.eye(1, widths["width"])
    index = fit_centres(data, max(1, int(min(widths["n"], sample) ** 0.5 / 2)), longest)

    @F.arrow_udf("int")
    def assign(column: pa.Array) -> pa.Array:
        return pa.array(index.lists_of(_matrix(column)), pa.int32())

    rows = rows.withColumn("list", assign("v"))
    sizes = {r["list"]: (r["n"], r["q"]) for r in rows.groupBy("list").agg(
        F.count("*").alias("n"), F.count_if("asks").alias("q")).collect()}  # one row per list
    index.sizes = np.array([sizes.get(k, (0, 0))[0] for k in range(len(index.centres))])
    wanted = max(1, round(probes * len(index.centres)))

    @F.arrow_udf("array<int>")
    def look_into(column: pa.Array) -> pa.Array:
        return pa.array([p.tolist() for p in index.probes(_matrix(column), wanted, k + 1)], pa.list_(pa.int32()))

    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.explode(look_into("v")).alias("list"))
    asked_of = -(-int(sum(q for _, q in sizes.values()) or 1) // block)  # blocks of queries for any list
    blocks = F.lit((-(-index.sizes // block)).clip(1).tolist())
    part = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    stored = rows.select("list", "vec_id", "v", part("vec_id", F.get(blocks, F.col("list"))).alias("b")).withColumn("a", every(F.lit(asked_of)))
    asked = asked.withColumn("a", part("query_id", F.lit(asked_of))).withColumn("b", every(F.get(blocks, F.col("list"))))

    def scan(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(asked):
            for query, ids, scores in scan_list(stored["vec_id"].to_numpy(), np.stack(stored["v"].to_numpy()),
                                                asked["query_id"].to_numpy(), np.stack(asked["q"].to_numpy()), k):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "a", "b"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(scan, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(embeddings, F.col("vec_id") % 20 == 0)
