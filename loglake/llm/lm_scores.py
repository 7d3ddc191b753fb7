"""Log probabilities of whole documents under a context-tree model of the corpus.

Documents are packed into runs of a few megabytes. Each run asks for the model's value of every
distinct byte gram and word that it holds, and says how often its training documents have it.
Counts are added up by bin in a tree: within groups of runs, within groups of these, and so on.
Each bin computes its values from the complete counts, and the answers go back down the same tree,
where each group gets the values that it asked for and no others. Then the runs score their
documents. So every document is learnt from or scored whole, no task holds the whole model, the
model grows with the corpus, and each level of the tree moves less than the one below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.context_trees import Tree, log2_chances
from loglake.llm.shingles import LOWER, mix, slices, word_hashes
from loglake.llm.work import partitions, saved, table, with_python

DEPTH = 5
RUN_BYTES = 8 << 20
TOGETHER = 64  # runs in a group, and groups in a group of the next level
END = 255  # never part of UTF-8: stands before and after every text
LOW16 = np.uint64(0xFFFF)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on: this compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _runs(batches: Iterator[pa.RecordBatch]):
    """Pack documents: their ids, fold, lengths and compressed lower-case text."""
    for batch in batches:
        ids, held = batch.column(0), batch.column(1)
        texts = [t or b"" for t in batch.column(2).to_pylist()]
        for i, j in slices(map(len, texts), RUN_BYTES):
            text = LOWER[np.frombuffer(b"".join(texts[i:j]), np.uint8)].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i:j].to_pylist()], pa.list_(pa.int64())), pa.array([held[i:j].to_pylist()], pa.list_(pa.bool_())),
                 pa.array([[len(t) for t in texts[i:j]]], pa.list_(pa.int64())), pa.array([len(text)], pa.int64()),
                 pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary())], ["ids", "held", "sizes", "bytes", "text"])


def _keys(sizes: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (gram, document) and (word, document) pairs of a run: 48 bits and 16 bits in one number."""
    ends = np.cumsum(sizes)
    grams = np.empty(len(text) + len(sizes), np.uint64)
    at = 0
    texts = [text[b - n:b] for n, b in zip(sizes, ends)]
    for i, j in slices(sizes, 1 << 18):
        data = np.frombuffer(b"".join(b"\xff" * DEPTH + t for t in texts[i:j]) + b"\xff", np.uint8).astype(np.uint64)
        key = np.zeros(len(data) - DEPTH, np.uint64)
        for k in range(1, DEPTH + 1):
            key = (key << np.uint64(8)) | data[DEPTH - k:len(data) - k]
        key = (key << np.uint64(8)) | data[DEPTH:]
        asked = np.ones(len(key), bool)  # the padding before each text but the first is not predicted
        starts = np.cumsum(sizes[i:j] + DEPTH)[:-1]
        asked[(starts[:, None] - np.arange(1, DEPTH)).ravel()] = False
        doc = np.repeat(np.arange(i, j, dtype=np.uint64), sizes[i:j] + 1)
        key = key[asked]
        grams[at:at + len(key)] = (key << np.uint64(16)) | doc
        at += len(key)
    words = []
    for i, j in slices(sizes, 1 << 18):
        hashes, n = word_hashes(texts[i:j])
        words.append((hashes & ~LOW16) | np.repeat(np.arange(i, j, dtype=np.uint64), n))
    grams.sort()
    words = np.concatenate(words)
    words.sort()
    return grams, words


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct upper 48 bits and where each begins."""
    upper = keys >> np.uint64(16)
    new = np.ones(len(keys), bool)
    new[1:] = upper[1:] != upper[:-1]
    first = np.flatnonzero(new)
    return upper[first], first


def _bins(grams: np.ndarray, words: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams go by the two bytes before the symbol, words by their own hash into a second set of bins."""
    return ((mix(grams >> np.uint64(32)) % np.uint64(bins)).astype(np.int64),
            (words % np.uint64(bins)).astype(np.int64) + bins)


def _questions(bins: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                train = ~np.array(row["held"])
                keys = _keys(np.array(row["sizes"]), pa.decompress(row["text"], row["bytes"], "zstd", asbytes=True))
                found = [_distinct(k) for k in keys]
                for (values, first), key, at in zip(found, keys, _bins(found[0][0], found[1][0], bins)):
                    if not len(values):
                        continue
                    counts = np.add.reduceat(train[(key & LOW16).astype(np.int64)].astype(np.uint32), first)
                    order = np.argsort(at, kind="stable")
                    some, start = np.unique(at[order], return_index=True)
                    parts = np.split(order, start[1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), row["run"])), pa.array(some), pa.array([_planes(values[p]) for p in parts]),
                         pa.array([_planes(counts[p].astype(np.uint32)) for p in parts])], ["run", "bin", "keys", "counts"])
    return run


def _added(group: pa.Table) -> pa.Table:
    """One row with the sums of a bin's counts."""
    keys = np.concatenate([_from_planes(k, np.uint64) for k in group.column("keys").to_pylist()])
    counts = np.concatenate([_from_planes(c, np.uint32 if len(c) * 2 == len(k) else np.int64) for k, c in zip(
        group.column("keys").to_pylist(), group.column("counts").to_pylist())]).astype(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.add.reduceat(counts, first)
    return pa.table({"bin": group.column("bin")[:1], "part": group.column("part")[:1], "keys": [_planes(keys[first])], "counts": [_planes(counts)],
                     "total": [int(counts.sum())], "known": [int((counts > 0).sum())]})


def _summary(batches: Iterator[pa.RecordBatch]):
    """What each bin's trees hand to the contexts of two bytes and less."""
    for batch in batches:
        for keys, counts in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
            tree = Tree(_from_planes(keys, np.uint64), _from_planes(counts, np.int64), DEPTH - 2)
            last = tree.levels[-1]
            yield pa.RecordBatch.from_arrays([pa.array(last.grams.astype(np.int64)), pa.array(last.counts),
                                              pa.array(list(tree.coded_by_gram()), pa.list_(pa.float64()))], ["gram", "count", "coded"])


def _values(bins: int, top: Tree | None):
    """A bin's keys with the log2 chance of each gram or the count of each word."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for n, keys, counts in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2))):
                count = _from_planes(counts, np.int64)
                value = count.astype(float) if n >= bins else log2_chances(_from_planes(keys, np.uint64), count, DEPTH, top)
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([0]), pa.array([keys]), pa.array([value.astype(np.float32).tobytes()])], ["bin", "part", "keys", "value"])
    return run


def _answers(kept: list[str]):
    """The values that each row of questions asks for, with the ``kept`` columns of that row."""
    def run(questions: pa.Table, values: pa.Table) -> pa.Table:
        keys = _from_planes(values.column("keys")[0].as_py(), np.uint64)
        value = np.frombuffer(values.column("value")[0].as_py(), np.float32)
        found = [value[np.searchsorted(keys, _from_planes(k, np.uint64))].tobytes() for k in questions.column("keys").to_pylist()]
        return questions.select(kept).append_column("value", pa.array(found, pa.binary()))
    return run


def _scored(bins: int, train_docs: int, tokens: int, known: int):
    unseen = np.log10(tokens + 0.1 * (known + 1))

    def run(runs: pa.Table, answers: pa.Table) -> pa.Table:
        row = runs.to_pylist()[0]
        docs = len(row["ids"])
        keys = _keys(np.array(row["sizes"]), pa.decompress(row["text"], row["bytes"], "zstd", asbytes=True))
        found = [_distinct(k) for k in keys]
        answer = dict(zip(answers.column("bin").to_pylist(), answers.column("value").to_pylist()))
        each = []
        for (values, first), key, at in zip(found, keys, _bins(found[0][0], found[1][0], bins)):
            value = np.empty(len(values))
            order = np.argsort(at, kind="stable")
            value[order] = np.concatenate([np.frombuffer(answer[b], np.float32) for b in np.unique(at)]) if len(values) else 0
            each.append((np.repeat(value, np.diff(np.append(first, len(key)))), (key & LOW16).astype(np.int64)))
        (chance, owner), (count, word_owner) = each
        words = np.bincount(word_owner, minlength=docs)
        base = np.bincount(word_owner, np.log10(count + 0.1), minlength=docs) + np.log10(train_docs + 0.1) - (words + 1) * unseen
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": pa.array(row["held"]), "n_tokens": words + 1,
            "n_known": np.bincount(word_owner, count > 0, minlength=docs).astype(np.int64) + (train_docs > 0),
            "train_tokens": np.full(docs, tokens), "base_score": base,
            "score": np.bincount(owner, chance, minlength=docs) * np.log10(2)})
    return run


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
                    together: int = TOGETHER) -> DataFrame:
    """Score every row's whole text with a model learnt from the rows where ``held_out`` is false.

    A-Z count as a-z and a null text is empty. Besides ``score``, the model's log10 probability
    of the text and its end, ``base_score`` is that of smoothed word counts; ``n_tokens`` counts
    the words and the end, ``n_known`` those seen in training, ``train_tokens`` all of training.
    Rows without an id are trained on; other columns are not read. ``together`` is how many runs or
    groups of runs one task adds up; it does not change the scores.
    """
    spark = with_python(docs.sparkSession)
    bins = partitions(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held"),
                         F.col(text_col).cast("binary").alias("text"))
    runs = saved(source.mapInArrow(_runs, "ids array<long>, held array<boolean>, sizes array<long>, bytes long, text binary")
                 .withColumn("run", F.monotonically_increasing_id()), "text-runs")
    groups = max(1, -(-runs.count() // together))
    asked = saved(runs.mapInArrow(_questions(bins), "run long, bin long, keys binary, counts binary")
                  .withColumn("part", F.pmod(F.xxhash64("run"), F.lit(groups)).cast("long")), "questions")
    above = F.floor(F.col("part") / together).cast("long")
    levels, below = [], asked
    while True:
        levels.append(saved(below.select("bin", "part", "keys", "counts").groupBy("bin", "part").applyInArrow(
            _added, "bin long, part long, keys binary, counts binary, total long, known long"), "counts"))
        if groups == 1:
            break
        groups = -(-groups // together)
        below = levels[-1].withColumn("part", above)
    counts = levels.pop()

    words = counts.where(F.col("bin") >= bins).agg(F.sum("total"), F.sum("known")).first()
    train_docs = runs.agg(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    tokens, known = (words[0] or 0) + train_docs, (words[1] or 0) + (train_docs > 0)

    grams = counts.where(F.col("bin") < bins).select("keys", "counts")
    # At most one row for every three bytes that follow each other, however large the corpus is.
    short = grams.mapInArrow(_summary, "gram long, count double, coded array<double>").toArrow()
    top = None
    if len(short):
        short = short.sort_by("gram")
        top = Tree(short.column("gram").to_numpy().astype(np.uint64), short.column("count").to_numpy(), 2,
                   np.array(short.column("coded").to_pylist()))
    shape = "bin long, part long, keys binary, value binary"
    values = saved(counts.select("bin", "keys", "counts").mapInArrow(_values(bins, top), shape), "values")
    while levels:
        lower = levels.pop().select("bin", "part", "keys", above.alias("above"))
        values = lower.groupBy("bin", "above").cogroup(values.groupBy("bin", "part")).applyInArrow(
            _answers(["bin", "part", "keys"]), shape)
    answers = asked.select("run", "bin", "part", "keys").groupBy("bin", "part").cogroup(values.groupBy("bin", "part")).applyInArrow(
        _answers(["run", "bin"]), "run long, bin long, value binary")
    return runs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(
        _scored(bins, train_docs, tokens, known), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a tenth of the ids is held out of training."""
    return score_documents(table(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
