"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into parts of equal size with few links between them.  A small
classifier learns from it which parts hold a vector's neighbours.  Every vector
is filed under its most probable part; a query visits its most probable parts,
as many as the sample needs for the recall asked for, and their vectors are
ranked by exact distance.

Of equal vectors only those with the smallest ids can be among the nearest, so
no more of them are filed.  A part that holds many vectors is searched in
blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.sources.tables import materialize, run_dir

SAMPLE_ROWS = 10_000
LINKS = 10
BLOCK_ROWS = 20_000
# Rows of the sample in one part, at least, and parts at most.
PART_ROWS, MOST_PARTS = 150, 64


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The nearest others of each vector."""
    found, squares = [], (vectors**2).sum(axis=1)
    links = min(links, len(vectors) - 1)
    for start in range(0, len(vectors), 500):
        rows = slice(start, start + 500)
        away = squares - 2 * vectors[rows] @ vectors.T
        away[np.arange(len(away)), np.arange(start, start + len(away))] = np.inf
        # A copy: a view would keep every distance's place in memory.
        found.append(np.argpartition(away, links - 1, axis=1)[:, :links].copy())
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 8, slack: float = 1.1) -> np.ndarray:
    """The part of each node: parts grow along the links up to an equal size,
    then nodes move to where most of their neighbours are, while there is room."""
    nodes = len(graph)
    room = int(np.ceil(slack * nodes / parts))
    near: list[list[int]] = [list(x) for x in graph.tolist()]
    for i, own in enumerate(graph.tolist()):
        for j in own:
            near[j].append(i)
    part, sizes, unseen = np.full(nodes, -1), np.zeros(parts, np.int64), 0
    share = -(-nodes // parts)
    for p in range(parts):
        front: list[int] = []
        at = 0
        while sizes[p] < share:
            if at == len(front):
                while unseen < nodes and part[unseen] >= 0:
                    unseen += 1
                if unseen == nodes:
                    break
                front.append(unseen)
            node, at = front[at], at + 1
            if part[node] < 0:
                part[node] = p
                sizes[p] += 1
                front += [j for j in near[node] if part[j] < 0]
    for _ in range(rounds):
        moves = 0
        for node in range(nodes):
            votes = np.bincount(part[near[node]], minlength=parts)
            votes[(sizes >= room) & (np.arange(parts) != part[node])] = -1
            best = int(np.argmax(votes))
            if votes[best] > votes[part[node]]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moves += 1
        if not moves:
            break
    return part


@dataclass
class Router:
    """A softmax classifier over parts, and how many of them to visit."""

    centre: np.ndarray
    weights: np.ndarray
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        shifted = vectors - self.centre[0]
        return np.concatenate([shifted / self.centre[1], np.ones((len(vectors), 1))], axis=1) @ self.weights


def learn_router(vectors: np.ndarray, recall: float = 0.97, steps: int = 300) -> Router:
    """Partition the neighbour graph of ``vectors`` and learn the way to its parts."""
    parts = int(np.clip(len(vectors) // PART_ROWS, 1, MOST_PARTS))
    centre = np.stack([vectors.mean(axis=0), vectors.std(axis=0) + 1e-9]) if len(vectors) else np.ones((2, 1))
    router = Router(centre, np.zeros((centre.shape[1] + 1, parts)), 1)
    if parts == 1:
        return router
    graph = neighbour_graph(vectors, LINKS)
    part = balanced_parts(graph, parts)
    wanted = np.full((len(vectors), parts), 0.0)
    for column in (np.arange(len(vectors))[:, None], graph):
        for k in range(column.shape[1]):
            np.add.at(wanted, (np.arange(len(vectors)), part[column[:, k]]), 1.0)
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.concatenate([(vectors - centre[0]) / centre[1], np.ones((len(vectors), 1))], axis=1)
    speed = np.zeros_like(router.weights)
    for _ in range(steps):
        guess = inputs @ router.weights
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - 0.5 * (inputs.T @ (guess - wanted) / len(vectors) + 1e-5 * router.weights)
        router.weights = router.weights + speed
    ranks = np.argsort(np.argsort(-(inputs @ router.weights), axis=1), axis=1)
    filed = ranks.argmin(axis=1)
    needed = np.sort(np.take_along_axis(ranks, filed[graph], axis=1).ravel())
    router.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return router


def _file(router, visits: int):
    """The most probable parts of each vector."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                scores = router.value.scores(np.stack(frame["vector"].to_numpy()).astype(np.float64))
                frame["parts"] = list(np.argsort(-scores, axis=1, kind="stable")[:, :visits].astype(np.int32))
                yield frame

    return run


def _nearest(k: int):
    """The ``k`` nearest rows of a block for each query that visits it."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        if not len(queries) or not len(rows):
            return pd.DataFrame({c: np.empty(0, t) for c, t in columns.items()})
        near, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["vec_id"].to_numpy(np.int64)
        out = {c: [] for c in columns}
        squares, asked = (near**2).sum(axis=1), np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for start in range(0, len(asked), 200):
            part = asked[start : start + 200]
            away = squares - 2 * part @ near.T + (part**2).sum(axis=1)[:, None]
            for query, vector, own in zip(queries["query_id"].to_numpy(np.int64)[start : start + 200], part, away):
                own[ids == query] = np.inf
                limit = np.partition(own, min(k, len(own)) - 1)[min(k, len(own)) - 1]
                close = np.flatnonzero(own <= (limit + 1e-9 * (1 + abs(limit)) if np.isfinite(limit) else np.finfo(float).max))
                exact = np.sqrt(((near[close] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[close], exact))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(ids[close][best])
                out["score"].append(exact[best])
        return pd.DataFrame({c: np.concatenate(v).astype(columns[c]) for c, v in out.items()})

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: finite numbers, not all
    zero, of the most common length; a repeated row once."""

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    fine = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    lengths = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return fine.where(F.size("vector") == (lengths[0]["n"] if lengths else 0)).distinct()


def nearest_neighbours(
    vectors: DataFrame,
    queries: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the ``k``
    nearest rows found for each row where ``queries`` (a condition on vec_id)
    holds, ties to the smaller id.  A query is not its own neighbour.

    Vectors that are NULL, zero, of another length or hold NULL or non-finite
    numbers take no part.  Rows with equal ids and different vectors are rows
    of their own, but none is a neighbour of another.  Other columns are
    ignored.  An empty table gives no rows."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    named = usable(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")))
    # Beyond a query itself and k others, copies of a vector are never among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = materialize(named.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), f"{folder}/rows")
    total = rows.where("copy = 1").count()
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(min(1.0, sample_rows / max(1, total)) * (1 << 30))
    sample = rows.where((F.col("copy") == 1) & picked).select("vector").toPandas()["vector"]
    learned = learn_router(np.stack(sample.to_numpy()).astype(np.float64) if len(sample) else np.empty((0, 1)), recall)
    router = spark.sparkContext.broadcast(learned)

    kind = named.schema["vector"].dataType.simpleString()
    fields = f"vec_id long, vector {kind}, parts array<int>"
    filed = rows.select("vec_id", "vector").mapInPandas(_file(router, 1), fields)
    filed = materialize(filed.select("vec_id", "vector", F.col("parts")[0].alias("part")), f"{folder}/filed")
    blocks = filed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = named.where(queries).select("vec_id", "vector").mapInPandas(_file(router, learned.visits), fields)
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode("parts").alias("part")).join(F.broadcast(blocks), "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = filed.join(F.broadcast(blocks), "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    found = (
        asked.select("query_id", "vector", "part", "block")
        .groupBy("part", "block")
        .cogroup(placed.select("vec_id", "vector", "part", "block").groupBy("part", "block"))
        .applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
