"""Nearest neighbours by multiprobe p-stable hashing.

Each table projects unit vectors on a few random directions and cuts these into cells. The
difference between a query's and a neighbour's projection is normally distributed with the
neighbours' distance, so each cell has a known chance to hold a neighbour. A query visits cells
from the likeliest on until these chances add up to ``target``; its candidates there are ranked
by exact cosine, and the best of all cells and tables are merged. A query that finds too few
visits every cell, which is exact.

How far neighbours lie apart is measured first, for a few queries against the whole table. So
queries of a clustered table visit few cells, and those of vectors without any structure, where no
index can rule much out, visit most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loglake.llm.near_vectors import matrix, unit_rows, usable
from loglake.llm.work import saved, table, with_python

REACH_CELLS = 4  # cells on each side of 0; the outermost ones are open-ended


def _projected(x: np.ndarray, table_no: int, directions: int, width: float) -> np.ndarray:
    rng = np.random.default_rng([23, table_no, x.shape[1]])
    lines, shift = rng.standard_normal((x.shape[1], directions)), rng.random(directions)
    return x @ lines / width + shift


def _cell_key(cells: np.ndarray) -> np.ndarray:
    return (cells + REACH_CELLS) @ ((2 * REACH_CELLS + 1) ** np.arange(cells.shape[1]))


def _by_length(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        widths = np.diff(batch.column(1).offsets.to_numpy())
        for width in np.unique(widths):
            rows = batch.take(pa.array(np.flatnonzero(widths == width)))
            yield rows.column(0), rows.column(1), unit_rows(matrix(rows.column(1), width))


def _homes(tables: int, directions: int, width: float):
    """The cell of every vector in every table."""
    def run(batches):
        for ids, vectors, x in _by_length(batches):
            for t in range(tables):
                cells = np.clip(np.floor(_projected(x, t, directions, width)).astype(np.int64), -REACH_CELLS, REACH_CELLS)
                yield pa.RecordBatch.from_arrays(
                    [ids, vectors, pa.array(np.full(len(x), t, np.int32)), pa.array(_cell_key(cells))], ["id", "vector", "table", "cell"])
    return run


def _visits(tables: int, directions: int, width: float, distance: float, target: float):
    """The cells that every query visits, likeliest first, until their chances reach the target."""
    cells = np.arange(-REACH_CELLS, REACH_CELLS + 1)
    edges = np.concatenate(([-np.inf], cells[1:], [np.inf]))
    grid = np.stack(np.meshgrid(*[cells] * directions, indexing="ij"), -1).reshape(-1, directions)
    keys = _cell_key(grid)
    normal = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))))

    def run(batches):
        for ids, vectors, x in _by_length(batches):
            for t in range(tables):
                at = _projected(x, t, directions, width)
                below = normal((edges - at[:, :, None]) * width / distance)
                chance = np.diff(below, axis=2)
                joint = np.ones((len(x), len(grid)))
                for d in range(directions):
                    joint *= chance[:, d, grid[:, d] + REACH_CELLS]
                order = np.argsort(-joint, 1, kind="stable")
                reached = np.cumsum(np.take_along_axis(joint, order, 1), 1) - np.take_along_axis(joint, order, 1)
                q, k = np.nonzero((reached < target) | (target >= 1))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(q)), vectors.take(pa.array(q)), pa.array(np.full(len(q), t, np.int32)),
                     pa.array(keys[order[q, k]])], ["id", "vector", "table", "cell"])
    return run


def _best_scores(asked: list[tuple[int, list[float]]], k: int):
    """The k largest cosines of each asked vector to the rows of one task: its place in the list, score."""
    ids = np.array([i for i, _ in asked])
    widths = np.array([len(v) for _, v in asked])

    def run(batches):
        best = np.full((len(asked), k), -np.inf)
        for found, _, x in _by_length(batches):
            same = np.flatnonzero(widths == x.shape[1])
            if len(same):
                near = unit_rows(np.array([asked[i][1] for i in same])) @ x.T
                near[ids[same][:, None] == found.to_numpy()] = -np.inf
                best[same] = np.partition(np.hstack((best[same], near)), -k, 1)[:, -k:]
        place, column = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(best[place, column])], ["place", "score"])
    return run


def usual_distance(vectors: DataFrame, queries: DataFrame, k: int, sample: int = 64) -> float:
    """The distance within which nine of ten queries have their k nearest unit vectors.

    ``sample`` queries, chosen by a hash of their id, are compared with every vector. Both tables
    hold ``id`` and ``vector``. If no query has k neighbours, the result is 1.
    """
    asked = [(r.id, r.vector) for r in queries.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    if not asked:
        return 1.0
    order = Window.partitionBy("place").orderBy(F.desc("score"))
    last = (vectors.mapInArrow(_best_scores(asked, k), "place long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("score").collect())
    far = [math.sqrt(max(0.0, 2 - 2 * r.score)) for r in last]
    return max(0.05, float(np.quantile(far, 0.9))) if far else 1.0


def _ranked(k: int):
    """The k nearest of a cell's block to each query that visits it."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return schema.empty_table()
        qv, bv = queries.column("vector").combine_chunks(), block.column("vector").combine_chunks()
        qw, bw = np.diff(qv.offsets.to_numpy()), np.diff(bv.offsets.to_numpy())
        qi, bi = queries.column("id").to_numpy(), block.column("id").to_numpy()
        out = []
        for width in np.intersect1d(qw, bw):
            a, b = np.flatnonzero(qw == width), np.flatnonzero(bw == width)
            x, y = unit_rows(matrix(qv.take(pa.array(a)), width)), unit_rows(matrix(bv.take(pa.array(b)), width))
            for i in range(0, len(a), 256):
                near = x[i:i + 256] @ y.T
                near[qi[a[i:i + 256]][:, None] == bi[b]] = -np.inf
                last = np.partition(near, -min(k, len(b)), 1)[:, -min(k, len(b))]
                p, q = np.nonzero((near >= last[:, None] - 1e-9) & (near > -np.inf))
                score = np.einsum("ij,ij->i", x[i + p], y[q])  # equal vectors get equal scores
                order = np.lexsort((bi[b[q]], -score, p))
                p, q, score = p[order], q[order], score[order]
                best = np.arange(len(p)) - np.searchsorted(p, p) < k
                out.append((qi[a[i + p[best]]], bi[b[q[best]]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=schema) if out else schema.empty_table()
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 2, directions: int = 3, width: float = 1.0,
            distance: float | None = None, target: float = 0.8, block: int = 4000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` with the largest cosine to each query, except the query's own id.

    ``distance`` is how far apart unit vectors may be that should still be found (None: as
    ``usual_distance`` measures it), ``target`` the chance to find them in each table. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id. Vectors that are null, empty, zero or hold null or
    non-finite components, and rows without an id, take no part. Rows that repeat an id and
    vector count once.
    """
    with_python(vectors.sparkSession)

    def cleaned(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            usable("vector") & F.col("id").isNotNull())
    asked = cleaned(queries)
    if distance is None:
        distance = usual_distance(cleaned(vectors), asked, k)
    shape = "id long, vector array<double>, table int, cell long"
    homes = saved(cleaned(vectors).mapInArrow(_homes(tables, directions, width), shape), "cells")
    sizes = saved(homes.groupBy("table", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "cell-sizes")
    blocks = homes.join(sizes, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).select(
        "id", "vector", "table", "cell", "block")

    def found(asked: DataFrame, chance: float, n_tables: int) -> DataFrame:
        known = sizes.select(F.col("table").alias("t"), F.col("cell").alias("c"), F.explode(
            F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
        visits = asked.mapInArrow(_visits(n_tables, directions, width, distance, chance), shape)
        visits = visits.join(known, (F.col("table") == F.col("t")) & (F.col("cell") == F.col("c"))).select(
            "id", "vector", "table", "cell", F.col("part").alias("block"))
        near = visits.groupBy("table", "cell", "block").cogroup(blocks.groupBy("table", "cell", "block")).applyInArrow(
            _ranked(k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)
    first = saved(found(asked, target, tables), "neighbours")
    enough = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = saved(asked.join(enough, "id", "left_anti"), "short-queries")
    wanted = ["query_id", "rank", "vec_id", "score"]
    return first.join(enough, F.col("query_id") == F.col("id"), "left_semi").select(wanted).unionByName(
        found(rest, 1.0, 1).select(wanted))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
