"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

Every qualifying pair is found: the filters below only rule out pairs that cannot qualify.

1. Documents with equal shingle sets are one class, held by its smallest id.
2. All shingles are dealt out by hash once, packed as arrays, and counted. A shingle of one
   document only cannot be shared. In any order that puts rare shingles first, two similar
   sets share a shingle of their prefixes, so a document whose prefix consists of such single
   shingles has no partner and leaves here, which is most of a corpus.
3. The rest is ordered by several global orders, all rare-first but with different ties.
   Documents that share a prefix shingle under the first order are gathered; there, a pair
   must share a prefix shingle under every order before its sets are compared.
4. A gathered cluster above ``block`` documents is compared in pairs of blocks, so no task
   holds a whole cluster, however large a group of near copies is. Each task returns links
   that keep its documents connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.components import connected_components
from loglake.llm.shingles import mix, shingle_sets, slices
from loglake.llm.work import partitions, saved, table, with_python

SLICE_BYTES = 4 << 20
SORTED_SHINGLES = 1 << 18


def _packed(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """Arrays packed as bytes, one per row, as views of the column's memory."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _lists(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of numbers, one per row, as views of the column's memory."""
    found = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        values, at = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        found += [values[a:b] for a, b in zip(at[:-1], at[1:])]
    return found


def _sets(batches: Iterator[pa.RecordBatch], words: int, most_bytes: int = SLICE_BYTES):
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = batch.column(1)
        for i, j in slices(pc.binary_length(texts).fill_null(0).to_pylist(), most_bytes):
            yield (ids[i:j], *shingle_sets(texts[i:j].to_pylist(), words))


def _fingerprints(words: int):
    """Per document: number of distinct shingles and two sums that identify the set."""
    def run(batches):
        for ids, owner, shingle in _sets(batches, words, SLICE_BYTES // 4):
            n = np.bincount(owner, minlength=len(ids))
            ends = np.cumsum(n)
            sums = []
            for salt in (1, 2):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingle + np.uint64(salt << 50)))))
                sums.append((total[ends] - total[ends - n]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), *map(pa.array, sums)],
                                             ["doc_id", "n_shingles", "sum_a", "sum_b"])
    return run


def _dealt(words: int, parts: int):
    """Shingles and their owners, packed by part: one row per slice of documents and part."""
    def run(batches):
        for ids, owner, shingle in _sets(batches, words):
            part = (shingle % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            out = []
            for p, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])):
                if j > i:  # each document's id once, and its position for every shingle
                    known, at = np.unique(ids[owner[order[i:j]]], return_inverse=True)
                    out.append((p, shingle[order[i:j]].tobytes(), known.tobytes(), at.astype(np.uint16).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], pa.binary() if k else pa.int32()) for k in range(4)],
                ["part", "shingles", "ids", "owners"])
    return run


def _shared(buckets: int):
    """Of one part's shingles, those that several documents have, packed by document bucket.

    Shingles are sorted and counted one range of hashes at a time, so that a large part needs
    little memory beside its own.
    """
    def run(group: pa.Table) -> pa.Table:
        shingles, ids, places = (_packed(group.column(c), kind) for c, kind in (
            ("shingles", np.uint64), ("ids", np.int64), ("owners", np.uint16)))
        bits = (sum(map(len, shingles)) // SORTED_SHINGLES).bit_length()
        found = []
        for k in range(1 << bits):
            chosen = [np.flatnonzero(s >> np.uint64(48 - bits) == k) for s in shingles]
            shingle = np.concatenate([s[at] for s, at in zip(shingles, chosen)])
            owner = np.concatenate([i[p[at]] for i, p, at in zip(ids, places, chosen)])
            order = np.argsort(shingle)
            shingle, owner = shingle[order], owner[order]
            starts = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]))
            count = np.diff(np.append(starts, len(shingle)))
            count = np.repeat(count, count)
            keep = count > 1
            found.append((shingle[keep], owner[keep], np.minimum(count[keep], 2**31 - 1).astype(np.int32)))
        shingle, owner, count = map(np.concatenate, zip(*found))
        bucket = (mix(owner.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, order[i:j]) for b, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])) if j > i]
        return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                         "owners": pa.array([owner[o].tobytes() for _, o in rows], pa.binary()),
                         "shingles": pa.array([shingle[o].tobytes() for _, o in rows], pa.binary()),
                         "counts": pa.array([count[o].tobytes() for _, o in rows], pa.binary())})
    return run


def _bucket_of(buckets: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            bucket = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *batch.columns], ["bucket", "doc_id", "n_shingles"])
    return run


def prefix_length(n, percent: int):
    """How many of n ordered shingles must hold one that a similar set shares."""
    return n - (percent * n + 99) // 100 + 1


def _candidates(percent: int):
    """Documents whose prefix holds a shared shingle, with their shared shingles and counts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("shingles", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int32()))])

    def run(classes: pa.Table, packed: pa.Table) -> pa.Table:
        if not len(classes) or not len(packed):
            return schema.empty_table()
        owner, shingle, count = (np.concatenate(_packed(packed.column(c), kind))
                                 for c, kind in (("owners", np.int64), ("shingles", np.int64), ("counts", np.int32)))
        order = np.lexsort((shingle, owner))
        owner, shingle, count = owner[order], shingle[order], count[order]
        ids = classes.column("doc_id").to_numpy()
        n = classes.column("n_shingles").to_numpy()
        first, last = np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right")
        single = n - (last - first)
        stay = np.flatnonzero((last > first) & (single < prefix_length(n, percent)))
        return pa.table([pa.array(ids[stay]), pa.array(n[stay]),
                         pa.array([shingle[first[k]:last[k]] for k in stay], pa.list_(pa.int64())),
                         pa.array([count[first[k]:last[k]] for k in stay], pa.list_(pa.int32()))], schema=schema)
    return run


def _prefix(shingle: np.ndarray, count: np.ndarray, n: int, percent: int, order: int) -> np.ndarray:
    """Shared shingles in the prefix under one global order: rare first, ties by a hash of that order."""
    ties = mix(shingle.view(np.uint64) + np.uint64(order << 52))
    at = np.lexsort((ties, count))
    return shingle[at[: max(0, prefix_length(n, percent) - (n - len(shingle)))]]


def _first_prefixes(percent: int):
    def run(batches):
        for batch in batches:
            for doc, n, s, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *map(_lists, batch.columns[2:])):
                found = _prefix(s, c, n, percent, 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc)), pa.array(found)],
                                                 ["doc_id", "shingle"])
    return run


def _linked(percent: int, orders: int):
    """Compare the documents of one unit and return links that connect all similar ones."""
    def run(group: pa.Table) -> pa.Table:
        ids, n = group.column("doc_id").to_numpy(), group.column("n_shingles").to_numpy()
        side = group.column("side").to_numpy()
        shingles, counts = _lists(group.column("shingles")), _lists(group.column("counts"))
        m = len(ids)

        def index(sets):
            """For each document, the documents that hold each of its shingles, with repeats."""
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets) if m else np.zeros(0, np.int64)
            _, flat = np.unique(flat, return_inverse=True)
            order = np.argsort(flat, kind="stable")
            owner = np.repeat(np.arange(m), sizes)[order]
            bounds = np.searchsorted(flat[order], np.arange(flat.max(initial=-1) + 2))
            ends = np.cumsum(sizes)

            def holders(k):
                mine = flat[ends[k] - sizes[k]:ends[k]]
                return np.concatenate([owner[bounds[t]:bounds[t + 1]] for t in mine]) if len(mine) else owner[:0]
            return holders

        filters = [index([_prefix(s, c, k, percent, o) for s, c, k in zip(shingles, counts, n)]) for o in range(orders)]
        everything = index(shingles)
        root = np.arange(m)
        for i in range(m):
            may = np.ones(m, bool)
            for holders in filters:
                hit = np.zeros(m, bool)
                hit[holders(i)] = True
                may &= hit
                if may.sum() < 2:
                    break
            may[: i + 1] = False
            may &= (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])) & ((side != side[i]) | (side < 0))
            if not may.any():
                continue
            common = np.bincount(everything(i), minlength=m)
            partners = np.flatnonzero(may & (100 * common >= percent * (n + n[i] - common)))
            if len(partners):
                old = np.unique(np.append(root[partners], root[i]))
                if len(old) > 1:
                    root[np.isin(root, old)] = old[0]
        linked = np.flatnonzero(root != np.arange(m))
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])})
    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, orders: int = 3, block: int = 1500,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of shingles and the smallest id it is connected with.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. A text with fewer words is one shingle of all its
    words; an empty or null text has none and is linked with nothing. Rows without an id are
    left out; rows that repeat an id stay and belong together. Other columns are not read.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, all long.
    """
    spark = with_python(docs.sparkSession)
    parts = partitions(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    info = saved(source.mapInArrow(_fingerprints(words), "doc_id long, n_shingles long, sum_a long, sum_b long"),
                 "shingle-sets")
    holders = info.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("holder"))

    dealt = source.mapInArrow(_dealt(words, parts), "part int, shingles binary, ids binary, owners binary")
    shared = dealt.groupBy("part").applyInArrow(
        _shared(parts), "bucket int, owners binary, shingles binary, counts binary")
    classes = (holders.groupBy(F.col("holder").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
               .mapInArrow(_bucket_of(parts), "bucket int, doc_id long, n_shingles long"))
    candidates = saved(
        classes.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
            _candidates(percent), "doc_id long, n_shingles long, shingles array<long>, counts array<int>"),
        "candidates")

    prefixes = saved(candidates.mapInArrow(_first_prefixes(percent), "doc_id long, shingle long"), "prefixes")
    least = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    clusters = saved(connected_components(prefixes.join(least, "shingle").select("doc_id", "least")), "clusters")

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = (clusters.join(sizes, "component")
              .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"),
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * parts)))
                      .otherwise(F.col("component")).alias("unit"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.least("mine", "other")).alias("low"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("mine", "other")).alias("high"),
                      F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("side")))
    links = (candidates.join(placed, "doc_id").groupBy("unit", "low", "high")
             .applyInArrow(_linked(percent, orders), "a long, b long"))
    found = saved(connected_components(links), "groups")

    held = info.join(holders, ["n_shingles", "sum_a", "sum_b"], "left")
    return (held.join(found, F.col("holder") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "holder", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows that hold the smallest id of their group, with all their columns.

    Rows without an id stay; of rows that repeat an id all stay or go.
    """
    groups = similar_groups(docs, words, percent, id_col=id_col, text_col=text_col)
    copies = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_of_another")).distinct(), "copies")
    return docs.join(copies, docs[id_col] == copies["copy_of_another"], "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(table(spark, sf_dir, "documents"), words=4, percent=85)
