"""Documents as token sequences of a fixed length, packed by a cutting-stock plan.

Documents are cut into full pieces and one shorter rest. How many rests there are of each length
is all the plan needs: a linear program over patterns (multisets of lengths that fill a sequence)
finds how often each pattern is used, and new patterns come from a knapsack over the program's
prices, until none would pay. Uses are rounded down to whole sequences. Rests are ranked within
their length, and their rank alone tells each one its sequence and place, so nothing is gathered.
Rests that no full pattern takes are laid end to end and cut where a sequence is full; the last
one is cut into powers of two. So no sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loglake.llm.packing import token_ids
from loglake.llm.work import saved, table, with_python

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECE + ", sequence_id long, offset long"


def _knapsack(prices: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price of items that fill each room from 0 to ``length`` exactly, and the item added last."""
    best, last = np.full(length + 1, -np.inf), np.full(length + 1, -1)
    best[0] = 0
    fitting = np.searchsorted(sizes, np.arange(length + 1), side="right")
    for room in range(1, length + 1):
        k = fitting[room]
        if k:
            totals = best[room - sizes[:k]] + prices[:k]
            last[room] = totals.argmax()
            best[room] = totals[last[room]]
    return best, last


def _items(last: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    counts = np.zeros(len(sizes), np.int64)
    while room:
        counts[last[room]] += 1
        room -= sizes[last[room]]
    return counts


def cost(filled: int, length: int) -> int:
    """Tokens a sequence takes with its padding, plus one, so that few long sequences beat many short ones."""
    return (filled if filled & (filled - 1) == 0 else length) + 1


def _start(sizes: np.ndarray, demand: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A first basis: one pattern after another, each used until one of its lengths is out of pieces.

    Large pieces count for more than their length, so that small ones are left to fill gaps. A
    pattern holds no length that an earlier one used up, so the patterns are independent.
    """
    left, patterns, costs = demand.astype(float), np.zeros((len(sizes), len(sizes)), np.int64), np.zeros(len(sizes))
    open_sizes = np.arange(len(sizes))
    while len(open_sizes):
        some = sizes[open_sizes]
        best, last = _knapsack((some / length) ** 1.2, some, length)
        counts = _items(last, some, length if np.isfinite(best[length]) else int(best.argmax()))
        held = np.flatnonzero(counts)
        times = left[open_sizes[held]] / counts[held]
        left[open_sizes[held]] -= times.min() * counts[held]
        out = held[times.argmin()]
        patterns[open_sizes[out], open_sizes] = counts
        costs[open_sizes[out]] = cost(int(counts @ some), length)
        open_sizes = np.delete(open_sizes, out)
    return patterns, costs


def pattern_uses(sizes: np.ndarray, demand: np.ndarray, length: int, gap: float = 5e-4,
                 rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (one row each, items per size) and how often each is used.

    ``sizes`` ascend and are below ``length``. The simplex method ends when no pattern would pay,
    within ``gap`` of sequences without any padding, or after ``rounds`` searches for patterns;
    every state in between is a valid plan.
    """
    n = len(sizes)
    demand = demand + 1e-3 * (np.arange(1, n + 1) * 0.618 % 1)  # without ties, every step gains something
    patterns, costs = _start(sizes, demand, length)
    inverse = np.linalg.inv(patterns.T.astype(float))
    full = [1 << k for k in range(length.bit_length()) if 1 << k < length] + [length]
    good = float(demand @ sizes) * (1 + 1 / length) * (1 + gap)
    pivots = 0
    for _ in range(rounds):
        prices, uses = costs @ inverse, inverse @ demand
        if costs @ uses <= good:
            break
        best, last = _knapsack(prices, sizes, length)
        # The best pattern around each size, and the best of each total that needs no padding.
        around = prices + best[length - sizes] - cost(length, length)
        found = [(around[k], k, length - sizes[k]) for k in np.argsort(-around)[:40] if np.isfinite(around[k])]
        found += [(best[room] - cost(room, length), -1, room) for room in [*full, int(best.argmax())] if np.isfinite(best[room])]
        entered = 0
        for gain, item, room in sorted(found, reverse=True):
            if gain <= 1e-6:
                break
            column = _items(last, sizes, room)
            if item >= 0:
                column[item] += 1
            price = cost(int(column @ sizes), length)
            if prices @ column - price > 1e-6:
                entered += _enter(column, price, patterns, costs, inverse, uses, prices)
        for k in np.flatnonzero(prices < -1e-9):  # room for an item may stay empty
            if prices[k] < -1e-9:
                entered += _enter(-(np.arange(n) == k).astype(np.int64), 0, patterns, costs, inverse, uses, prices)
        if not entered:
            break
        pivots += entered
        if pivots > 200:
            inverse, pivots = np.linalg.inv(patterns.T.astype(float)), 0
    return patterns, np.maximum(inverse @ demand, 0)


def _enter(column, price, patterns, costs, inverse, uses, prices) -> int:
    """Put a column into the basis for the one that reaches zero first; all arrays are updated in place."""
    some = np.flatnonzero(column)
    change = inverse[:, some] @ column[some]
    falls = np.flatnonzero(change > 1e-6)
    if not len(falls):
        return 0
    out = falls[(np.maximum(uses[falls], 0) / change[falls]).argmin()]
    gain = prices @ column - price
    row, step = inverse[out] / change[out], max(uses[out], 0) / change[out]
    inverse -= np.outer(change, row)
    inverse[out] = row
    uses -= step * change
    uses[out] = step
    prices -= gain * row
    patterns[out], costs[out] = column, price
    return 1


@dataclass
class Plan:
    """Where the pieces of each length go, by their rank within the length.

    ``runs[size]`` holds, by ascending first rank, (first rank, items per sequence, first sequence,
    offset of the first item). Ranks from ``whole[size]`` on are laid end to end from position
    ``laid[size]`` and cut at ``cuts``; the sequence of a position follows from ``first_laid``.
    """
    length: int
    runs: dict[int, np.ndarray]
    whole: np.ndarray
    laid: np.ndarray
    total: int
    first_laid: int

    def ends(self) -> np.ndarray:
        """Ends of the last, shorter sequences: what is left at the end, in powers of two."""
        full, rest = divmod(self.total, self.length)
        bits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        return full * self.length + np.cumsum([0, *bits])


def make_plan(histogram: dict[int, int], length: int) -> Plan:
    """Plan all sequences from the number of pieces of each length (1 to ``length``)."""
    runs, sequence = {length: [(0, 1, 0, 0)]}, histogram.get(length, 0)
    whole, taken = np.zeros(length + 1, np.int64), dict.fromkeys(histogram, 0)
    whole[length] = sequence
    sizes = np.array(sorted(s for s in histogram if s < length), np.int64)
    if len(sizes):
        left = np.array([histogram[s] for s in sizes.tolist()], np.int64)
        patterns, uses = pattern_uses(sizes, left, length)
        filled = patterns @ sizes
        keep = (patterns.min(axis=1) >= 0) & (filled > 0) & ((filled & (filled - 1) == 0) | (filled == length))
        patterns, uses = patterns[keep], uses[keep]
        times = np.floor(uses + 1e-6).astype(np.int64)
        for k in np.argsort(-times, kind="stable"):  # rounding errors must not use an item twice
            some = patterns[k] > 0
            times[k] = min(times[k], (left[some] // patterns[k][some]).min())
            left -= times[k] * patterns[k]
        for k in np.argsort(np.floor(uses) - uses, kind="stable"):  # largest fraction first
            if (patterns[k] <= left).all():
                times[k] += 1
                left -= patterns[k]
        for pattern, n in zip(patterns[times > 0], times[times > 0].tolist()):
            offset = 0
            for k in np.flatnonzero(pattern):
                size, items = int(sizes[k]), int(pattern[k])
                runs.setdefault(size, []).append((taken[size], items, sequence, offset))
                taken[size] += n * items
                offset += size * items
            sequence += n
        whole[sizes] = [taken[s] for s in sizes.tolist()]
    laid, position = np.zeros(length + 1, np.int64), 0
    for size in sizes.tolist():
        laid[size] = position
        position += (histogram[size] - taken[size]) * size
    return Plan(length, {s: np.array(r, np.int64) for s, r in runs.items()}, whole, laid, position, sequence)


def _pieces(folder: str, length: int, end: int):
    """Full pieces and rests with their rank among this task's pieces of the same length; rests keep their ids."""
    def run(batches: Iterator[pa.RecordBatch]):
        task, seen = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part, out = batch.slice(i, 500), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(token_ids(text, folder), np.array([end], "<u4"))
                    for a in range(0, len(ids), length):
                        piece = ids[a:a + length]
                        n = len(piece)
                        out.append((doc, a, n, zlib.crc32(piece.tobytes()), len(ids), task, seen[n],
                                    piece.tobytes() if n < length else None))
                        seen[n] += 1
                types = [*[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"])
    return run


def _whole(plan: Plan):
    """Sequence and offset of pieces that stay whole."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            order = np.argsort(size, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
                if len(rows):
                    runs = plan.runs[int(size[rows[0]])]
                    first, items, start, at = runs[np.searchsorted(runs[:, 0], rank[rows], side="right") - 1].T
                    sequence[rows] = start + (rank[rows] - first) // items
                    offset[rows] = at + (rank[rows] - first) % items * size[rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def _cut(plan: Plan):
    """Pieces laid end to end, cut where a sequence is full."""
    def run(batches: Iterator[pa.RecordBatch]):
        tail = plan.ends()
        for batch in batches:
            out = []
            for doc, start, size, _, tokens, rank, ids in zip(*[c.to_pylist() for c in batch.columns]):
                a = int(plan.laid[size] + (rank - plan.whole[size]) * size)
                stops = [*range((a // plan.length + 1) * plan.length, int(tail[0]) + 1, plan.length), *tail[1:].tolist()]
                at = a
                for stop in stops:
                    if stop <= at:
                        continue
                    to = min(stop, a + size)
                    if at >= tail[0]:
                        short = int(np.searchsorted(tail, at, side="right")) - 1
                        sequence, begin = tail[0] // plan.length + short, tail[short]
                    else:
                        sequence, begin = at // plan.length, at // plan.length * plan.length
                    part = ids[4 * (at - a):4 * (to - a)]
                    out.append((doc, start + at - a, to - at, zlib.crc32(part), tokens,
                                int(plan.first_laid + sequence), int(at - begin)))
                    at = to
                    if at == a + size:
                        break
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 7)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_by_patterns(docs: DataFrame, tokenizers: str, length: int = 1024, end: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence of at most ``length`` tokens.

    A document is its ids and then ``end``; a null text has no ids. ``tokenizers`` is the folder
    with the vocabulary. Every sequence holds ``length`` tokens or a power of two. Returns
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` per piece; rows with a null or repeated id are packed like any other, further
    columns are not read, and an empty table gives no rows.
    """
    spark = with_python(docs.sparkSession)
    pieces = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _pieces(tokenizers, length, end), PIECE + ", task int, nth long, ids binary"), "pieces")
    counts = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    plan = make_plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, length)

    # Ranks go on from task to task; each task and length needs one number for that.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.get(F.lit(plan.whole.tolist()), F.col("length").cast("int"))
    first = saved(counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-ranks")
    kept = pieces.drop("ids").join(first.drop("n"), ["task", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
    left = pieces.join(first.where(F.col("first") + F.col("n") > whole).drop("n"), ["task", "length"]).withColumn(
        "rank", F.col("first") + F.col("nth"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"]
    return (kept.where(F.col("rank") < whole).select(columns).mapInArrow(_whole(plan), PLACED)
            .unionByName(left.where(F.col("rank") >= whole).select(*columns, "ids").mapInArrow(_cut(plan), PLACED)))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens without padding."""
    return pack_by_patterns(table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
