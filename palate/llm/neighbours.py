"""Nearest neighbours by cosine, over balanced posting lists.

* A bounded sample of vectors is halved until each part is small; the parts' means are
  the centroids, so lists hold about equally many vectors.
* Every vector joins the list of its nearest centroid, and also the lists whose
  centroids are hardly further: vectors at a boundary are found from either side.
* Centroids are found by walking a graph of near centroids in memory.  A query reads
  the lists whose centroids are at most ``probe_ratio`` times as far as the nearest.
* Lists and their queries are dealt to blocks of bounded size, so that a list that
  holds a large share of all vectors is read by many tasks.

Vectors that are null, zero or of another length than most, or that hold null or
non-finite numbers, take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palate.llm.tables import read_table, saved

LINKS = 24
BEAM = 256


def balanced_parts(vectors: np.ndarray, size: int, seed: int = 5) -> list[np.ndarray]:
    """Parts of at most ``size`` rows, by halving along the line between two means."""
    random = np.random.default_rng(seed)
    waiting, parts = [np.arange(len(vectors))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            parts.append(rows)
            continue
        part = vectors[rows]
        a, b = part[random.choice(len(part), 2, replace=False)]
        for _ in range(5):
            near = part @ (a - b) > np.median(part @ (a - b))
            if near.all() or not near.any():
                break
            a, b = part[near].mean(axis=0), part[~near].mean(axis=0)
        order = np.argsort(part @ (a - b), kind="stable")
        half = len(rows) // 2
        waiting += [rows[order[:half]], rows[order[half:]]]
    return parts


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few others."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray, seed: int = 6) -> CentroidGraph:
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1 : LINKS + 1]
        far = np.random.default_rng(seed).integers(0, len(centroids), (len(centroids), 4))
        return CentroidGraph(centroids, np.hstack([near, far]))

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Each query's nearest centroids found and their distances, nearest first."""
        beam = min(beam, len(self.centroids))
        count, rows = len(queries), np.arange(len(queries))
        distance = np.full((count, len(self.centroids)), np.inf, dtype=np.float32)
        open_ = np.full_like(distance, np.inf)
        start = np.linspace(0, len(self.centroids) - 1, min(8, len(self.centroids))).astype(int)
        distance[:, start] = open_[:, start] = 1 - queries @ self.centroids[start].T
        for _ in range(beam):
            best = open_.argmin(axis=1)
            if np.isinf(open_[rows, best]).all():
                break
            open_[rows, best] = np.inf
            following = self.links[best]
            new = np.isinf(distance[rows[:, None], following])
            found = 1 - np.einsum("qd,qld->ql", queries, self.centroids[following])
            at = np.nonzero(new)
            distance[at[0], following[at]] = found[at]
            open_[at[0], following[at]] = found[at]
        order = np.argsort(distance, axis=1)[:, :beam]
        # Distances between unit vectors, so that ratios mean the same everywhere.
        return order, np.sqrt(2 * np.maximum(np.take_along_axis(distance, order, axis=1), 0))


def _unit_rows(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that take part, and their vectors in double precision."""
    sizes = np.diff(column.offsets.to_numpy())
    good = (sizes == length) & ~column.is_null().to_numpy(zero_copy_only=False)
    kept = column.filter(pa.array(good)).flatten()
    vectors = kept.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    fine = np.isfinite(norms) & (norms > 0)
    return np.flatnonzero(good)[fine], vectors[fine]


def _normal(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def distinct_rows(names: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of all rows but those that repeat an earlier one's name and vector."""
    if len(np.unique(names)) == len(names):
        return np.arange(len(names))
    first: dict[tuple[int, bytes], int] = {}
    for i, (name, vector) in enumerate(zip(names.tolist(), vectors)):
        first.setdefault((name, vector.tobytes()), i)
    return np.fromiter(first.values(), dtype=np.int64)


def best_matches(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, names: np.ndarray, k: int) -> Iterator[tuple]:
    """``query, vector, score`` of each query's ``k`` best rows, ties to smaller ids.  A fast
    product preselects; the scores themselves don't depend on a row's place."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query, own in zip(queries, ids):
        size = np.sqrt((query * query).sum())
        rough = np.where(names == own, -np.inf, vectors @ query / (norms * size))
        limit = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
        near = np.flatnonzero(rough >= max(limit - 1e-9, -1.5))
        scores = (vectors[near] * query).sum(axis=1) / (norms[near] * size)
        for i in np.lexsort((names[near], -scores))[:k]:
            yield own, names[near[i]], scores[i]


def nearest(
    vectors: DataFrame,
    every: int,
    k: int = 5,
    sample: int = 20_000,
    part_rows: int = 64,
    join_ratio: float = 1.03,
    probe_ratio: float = 1.3,
    block_rows: int = 20_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows of ``vectors`` (vec_id,
    embedding) for each row whose vec_id is divisible by ``every``, itself excluded.

    ``sample`` bounds the vectors that the centroids are fitted on; every vector is
    indexed.  Repeated rows are one candidate; rows that share an id but not the score are several.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None or usual["n"] == 0:
        return spark.createDataFrame([], schema)
    length, total = usual["n"], usual["count"]
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, sample / total) * (1 << 30)))
    drawn = vectors.where(chance).select("embedding").limit(2 * sample).toArrow()["embedding"].combine_chunks()
    fitted = _normal(_unit_rows(drawn, length)[1]) if len(drawn) else np.zeros((0, length), np.float32)
    if len(fitted):
        parts = balanced_parts(fitted, part_rows)
        means = np.stack([fitted[p].mean(axis=0) for p in parts])
        means = means[np.linalg.norm(means, axis=1) > 0]
    if not len(fitted) or not len(means):
        means = np.eye(1, length)
    graph = spark.sparkContext.broadcast(CentroidGraph.build(np.unique(_normal(means), axis=0)))

    def place(batches):
        for batch in batches:
            rows, found = _unit_rows(batch.column("embedding"), length)
            names = batch.column("vec_id").to_numpy()[rows]
            for at in range(0, len(rows), 2000):
                part, ids = found[at : at + 2000], names[at : at + 2000]
                lists, far = graph.value.search(_normal(part))
                asks = ids % every == 0
                for is_query, chosen in ((False, np.ones(len(ids), dtype=bool)), (True, asks)):
                    ratio = probe_ratio if is_query else join_ratio
                    wanted = (far <= far[:, :1] * ratio + 1e-6) & np.isfinite(far) & chosen[:, None]
                    row, column = np.nonzero(wanted)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(lists[row, column].astype(np.int32)),
                            pa.array(np.full(len(row), is_query)),
                            pa.array(ids[row]),
                            pa.FixedSizeListArray.from_arrays(pa.array(part[row].astype(np.float32).ravel()), length).cast(pa.list_(pa.float32())),
                        ],
                        ["list", "is_query", "vec_id", "embedding"],
                    )

    placed = saved(vectors.mapInArrow(place, "list int, is_query boolean, vec_id long, embedding array<float>"), "posting-lists")
    asking = F.col("is_query").cast("int")
    blocks = placed.groupBy("list").agg(
        F.ceil(F.sum(1 - asking) / block_rows).alias("v"), F.ceil(F.sum(asking) / block_rows).alias("q")
    ).where("v > 0 AND q > 0")

    # A row goes to its own block, once for every block of the other side.
    own = F.when(F.col("is_query"), F.col("q")).otherwise(F.col("v"))
    other = F.when(F.col("is_query"), F.col("v")).otherwise(F.col("q"))
    cells = placed.join(blocks, "list").select(
        "list",
        "is_query",
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id"), own).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), other - 1)).alias("other"),
    )
    held, asked = F.when(F.col("is_query"), F.col("other")), F.when(F.col("is_query"), F.col("own"))
    cells = cells.groupBy(
        "list", held.otherwise(F.col("own")).alias("v"), asked.otherwise(F.col("other")).alias("q")
    )

    def match(cell: pa.Table) -> pa.Table:
        flat = cell["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        values, names = flat.astype(np.float64).reshape(-1, length), cell["vec_id"].to_numpy()
        asks = cell["is_query"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            held = np.flatnonzero(~asks)
            held = held[distinct_rows(names[held], values[held])]
            found = list(best_matches(values[asks], names[asks], values[held], names[held], k))
        query, name, score = zip(*found) if found else ((), (), ())
        return pa.table({
            "query_id": pa.array(query, pa.int64()),
            "vec_id": pa.array(name, pa.int64()),
            "score": pa.array(score, pa.float64()),
        })

    matches = cells.applyInArrow(match, "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, sf_dir, "embeddings"), every=50)
