"""Near-duplicate vectors by cross-polytope hashing.

Random signs and fast Hadamard transforms, three times over, rotate a vector at n log n cost.
The axis it then points along most, with its sign, is its hash; two or more rotations, as the
vectors' length asks for, make one table's bucket. Vectors just beside a border are also put into the next likely buckets. Vectors that
share a bucket are compared exactly, in blocks where a bucket is large, and each pair counts in
the first bucket it shares. Tasks return counts and connecting links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.components import connected_components
from loglake.llm.work import partitions, saved, table, with_python


def usable(vector: str):
    """True where a vector has components, all finite, and is not zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column of equal lengths as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), width)


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of extreme components in range
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; rows are padded to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
    return x / size ** 1.5


def bucket_keys(x: np.ndarray, tables: int, probes: int, polytopes: int = 2, seed: int = 11) -> np.ndarray:
    """The most likely buckets of every unit row in every table: (rows, tables * probes).

    A bucket is a vertex of each of the cross-polytopes. Each one's three likeliest vertices are
    combined, in order of how little they fall behind the best; only the likeliest go on to the next.
    """
    keys = []
    for t in range(tables):
        rng = np.random.default_rng([seed, t])
        cost, bucket = np.zeros((len(x), 1)), np.zeros((len(x), 1), np.int64)
        for _ in range(polytopes):
            y = rotate(x, rng)
            top = np.argsort(-np.abs(y), 1)[:, :3]
            value = np.take_along_axis(y, top, 1)
            cost = (cost[:, :, None] + ((np.abs(value[:, :1]) - np.abs(value)) ** 2)[:, None]).reshape(len(x), -1)
            # Buckets that meet by chance in the rest are only compared more often than needed.
            bucket = ((bucket[:, :, None] * (1 << 20) + (2 * top + (value < 0))[:, None]) % ((1 << 43) - 57)).reshape(len(x), -1)
            best = np.argsort(cost, 1, kind="stable")[:, :probes]
            cost, bucket = np.take_along_axis(cost, best, 1), np.take_along_axis(bucket, best, 1)
        keys.append(bucket + (t << 44))
    return np.hstack(keys)


def polytopes_for(width: int) -> int:
    """How many cross-polytopes make about a million buckets or more of vectors with ``width`` components.

    The number depends on nothing else, so two vectors share a bucket, or don't, whatever else the
    table holds.  Short vectors get fewer, as so many borders would part near ones.
    """
    vertices, count = 2 << max(1, (width - 1).bit_length()), 2
    while vertices ** count < 1 << 20 and count < width - 1:
        count += 1
    return count


def _hashed(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            widths = np.diff(batch.column(2).offsets.to_numpy())
            for width in np.unique(widths):
                rows = batch.take(pa.array(np.flatnonzero(widths == width)))
                keys = bucket_keys(unit_rows(matrix(rows.column(2), width)), tables, probes, polytopes_for(int(width)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(list(keys), pa.list_(pa.int64()))],
                                                 ["vec_id", "label", "keys"])
    return run


def joined(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Merge the groups that the pairs (p, q) link; every member's root is its group's smallest member.

    A pair is set aside only once both its ends have the same root, so no link is lost where a
    group meets several others.
    """
    while True:
        a, b = root[p], root[q]
        apart = a != b
        if not apart.any():
            return root
        p, q, a, b = p[apart], q[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


SMALL_BUCKET = 32


def near_pairs(x: np.ndarray, bucket: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (p < q) of unit rows in the same bucket with a cosine of at least ``least``, in parts.

    ``bucket`` is sorted. Buckets of up to 32 rows are compared all at once, each row with the one
    after it, then with the second after it, and so on; a larger one is multiplied with itself.
    """
    bounds = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
    size = np.diff(bounds)
    small = np.flatnonzero(np.repeat(size <= SMALL_BUCKET, size))
    for step in range(1, min(SMALL_BUCKET, len(small))):
        p, q = small[:-step], small[step:]
        same = bucket[p] == bucket[q]
        p, q = p[same], q[same]
        if not len(p):
            break
        for i in range(0, len(p), 1 << 14):
            a, b = p[i:i + (1 << 14)], q[i:i + (1 << 14)]
            near = np.einsum("ij,ij->i", x[a], x[b]) >= least
            yield a[near], b[near]
    for start, end in zip(bounds[:-1][size > SMALL_BUCKET], bounds[1:][size > SMALL_BUCKET]):
        for i in range(start, end, 512):
            p, q = np.nonzero(x[i:min(i + 512, end)] @ x[start:end].T >= least)
            yield p[p + i < q + start] + i, q[p + i < q + start] + start


def _compared(least: float):
    """Within one unit, per vector: how many it is linked with for the first time, and a connected vector."""
    def run(group: pa.Table) -> pa.Table:
        ids, weight, side = (group.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
        key, label = group.column("key").to_numpy(), group.column("label").to_numpy()
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        vectors = group.column("vector").combine_chunks()
        widths = np.diff(vectors.offsets.to_numpy())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for width in np.unique(widths):
            order = np.flatnonzero(widths == width)
            order = order[np.lexsort((label[order], key[order]))]
            bucket = np.cumsum(np.append(0, (np.diff(key[order]) != 0) | (np.diff(label[order]) != 0)))
            for p, q in near_pairs(unit_rows(matrix(vectors.take(pa.array(order)), width)), bucket, least):
                p, q = order[p], order[q]
                apart = (side[p] != side[q]) | (side[p] < 0)
                p, q = p[apart], q[apart]
                first = np.ones(len(p), bool)
                for k in range(keys.shape[1]):  # pairs that share an earlier bucket count there
                    mine = keys[p, k]
                    first &= ~((mine < key[p]) & (keys[q] == mine[:, None]).any(1))
                p, q = p[first], q[first]
                np.add.at(links, p, weight[q])
                np.add.at(links, q, weight[p])
                root = joined(root, p, q)
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "links": links[found], "other": ids[root[found]]})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, tables: int = 8, probes: int = 4, block: int = 4000,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector how many others with the same label have a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by links) and
    ``kept`` (true for that one). Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label or id, are linked with nothing. Vectors of different
    lengths are never linked. Rows that repeat an id and vector count once.
    """
    spark = with_python(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = saved(good.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")), "vectors")
    keyed = saved(classes.select("vec_id", "label", "vector").mapInArrow(
        _hashed(tables, probes), "vec_id long, label long, keys array<long>"), "bucket-keys")
    listed = keyed.select("vec_id", "label", F.explode("keys").alias("key"))
    shared = saved(listed.groupBy("label", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    blocks = F.ceil(F.col("n") / block).cast("int")
    units = 4 * partitions(spark)
    placed = (listed.join(shared, ["label", "key"]).withColumn("blocks", blocks)
              .withColumn("mine", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("vec_id", "key", F.pmod(F.xxhash64("label", "key", F.least("mine", "other"), F.greatest("mine", "other")), F.lit(units)).alias("unit"),
                      F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                      F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("side")))
    compared = (placed.join(classes, "vec_id").join(keyed.select("vec_id", "keys"), "vec_id")
                .groupBy("unit", "low", "high").applyInArrow(_compared(least), "vec_id long, links long, other long"))
    found = saved(compared, "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = saved(connected_components(found.select("vec_id", "other")), "vector-groups")

    members = rows.join(classes.select("label", "vector", F.col("vec_id").alias("holder"), "copies"), ["label", "vector"], "left")
    members = members.select("vec_id", "holder", "copies")
    return (members.join(links.withColumnRenamed("vec_id", "linked"), F.col("holder") == F.col("linked"), "left")
            .join(groups, F.col("holder") == F.col("node"), "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("component", "holder", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label at a cosine of 0.98."""
    return near_vectors(table(spark, sf_dir, "embeddings"))
