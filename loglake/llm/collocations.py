"""Phrases whose words keep company more often than chance has it.

Counting phrases of up to three words means counting the suffixes of the text, cut after three
words. They are partitioned by their first words: a first pass counts suffixes per group of first
words, groups are formed so that each fits the memory budget of a task, and a first word that is
too frequent for that is split by the words behind it. In a second pass each task sends its
suffixes on, counted and with words as numbers of a small dictionary. Each group then builds its
own part of the suffix tree: sorted suffixes whose leaf totals add up to the count of every node.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loglake.llm.work import partitions, saved, table, with_python

END = b"\xff"  # marks the end of a piece; no UTF-8 text holds this byte
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0a\x0b\x0c\x0d\t",
                          b"abcdefghijklmnopqrstuvwxyz" + END * 10 + b" ")
BUCKETS = 1 << 16
TEXT_AT_ONCE = 8 << 20
NODE = ["lang", "words", "phrase", "f"]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined up to a few megabytes; longer ones are cut between pieces."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode().translate(LETTERS)
            at = 0
            while at < len(data):
                end = data.find(END, at + TEXT_AT_ONCE) if len(data) - at > TEXT_AT_ONCE else -1
                part = data[at:end] if end >= 0 else data[at:]
                waiting[lang].append(part)
                at, size = at + len(part) + 1, size + len(part)
                if size > TEXT_AT_ONCE:
                    yield from ((name, END.join(parts)) for name, parts in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((name, END.join(parts)) for name, parts in waiting.items())


def _grouped(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Distinct rows with their summed counts, and for each row the number of its prefix node at every depth."""
    nodes, node = [], np.zeros(len(counts), np.int64)
    for column in columns:
        node = np.unique(node * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
        nodes.append(node)
    first = np.unique(node, return_index=True)[1]
    total = np.bincount(node, counts, len(first)).astype(np.int64)
    return [c[first] for c in columns], total, [n[first] for n in nodes]


def _suffixes(text: bytes, longest: int) -> tuple[list[bytes], list[np.ndarray], np.ndarray]:
    """The words (from number 1), and distinct suffixes of ``longest`` words with counts; 0 ends a piece."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    numbers[END] = 0
    ids = np.array([numbers[w] for w in text.replace(END, b" \xff ").split(b" ") if w] + [0] * longest, np.int64)
    columns = [ids[:len(ids) - longest]]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] > 0, ids[k:len(ids) - longest + k], 0))
    starts = columns[0] > 0
    columns, counts, _ = _grouped([c[starts] for c in columns], np.ones(int(starts.sum()), np.int64))
    return list(numbers), columns, counts


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of several hashed columns."""
    out = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        out = (out ^ c) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = zlib.crc32(lang.encode())
    return np.array([zlib.crc32(w, start) for w in words], np.uint64)


def _sizes(longest: int):
    """How many suffixes begin in each bucket of first words."""
    def run(batches: Iterator[pa.RecordBatch]):
        held = np.zeros(BUCKETS, np.int64)
        for lang, text in _texts(batches):
            words, columns, _ = _suffixes(text, longest)
            held += np.bincount(_mixed([_hashes(lang, words)[columns[0]]]) % np.uint64(BUCKETS), minlength=BUCKETS)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(held[some])], ["bucket", "n"])
    return run


def _groups(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The first group of each bucket and how many groups it is split over."""
    parts = np.maximum(1, -(-sizes // budget))
    group, filled, number = np.zeros(BUCKETS, np.int64), 0, 0
    for k in np.flatnonzero(sizes):
        if parts[k] > 1 or filled + sizes[k] > budget:
            number, filled = number + 1, 0
        group[k] = number
        filled += sizes[k]
        if parts[k] > 1:
            number, filled = number + int(parts[k]), 0
    return group, parts


def _dealt(longest: int, group: np.ndarray, parts: np.ndarray):
    """Counted suffixes by group, each block with a dictionary of its own."""
    def run(batches: Iterator[pa.RecordBatch]):
        for lang, text in _texts(batches):
            words, columns, counts = _suffixes(text, longest)
            if not len(counts):
                continue
            hashed = _hashes(lang, words)
            bucket = (_mixed([hashed[columns[0]]]) % np.uint64(BUCKETS)).astype(np.int64)
            spread = (_mixed([hashed[c] for c in columns]) % parts[bucket].astype(np.uint64)).astype(np.int64)
            to = group[bucket] + spread
            order = np.argsort(to, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                used, local = np.unique(np.concatenate([c[rows] for c in columns] + [[0]]), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(to[rows[0]])]), pa.array([lang]), pa.array([b" ".join([words[k] for k in used[1:]])]),
                     pa.array([local[:-1].astype("<i4").tobytes()]), pa.array([counts[rows].astype("<i8").tobytes()])],
                    ["group", "lang", "words", "suffixes", "counts"])
    return run


def _nodes(longest: int, least: int, parts: np.ndarray):
    """Counts of all nodes in one group's part of the tree. Nodes that other groups share are never left out."""
    def run(blocks):
        out = []
        langs = blocks.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
            numbers[b""] = 0
            columns, counts = [[] for _ in range(longest)], []
            for k, name in enumerate(langs):
                if name == lang:
                    here = np.array([0] + [numbers[w] for w in blocks.column("words")[k].as_py().split(b" ")], np.int64)
                    ids = np.frombuffer(blocks.column("suffixes")[k].as_py(), "<i4").reshape(longest, -1)
                    for column, part in zip(columns, ids):
                        column.append(here[part])
                    counts.append(np.frombuffer(blocks.column("counts")[k].as_py(), "<i8"))
            leaves, counts, nodes = _grouped([np.concatenate(c) for c in columns], np.concatenate(counts))
            words = list(numbers)
            shared = parts[(_mixed([_hashes(lang, words)]) % np.uint64(BUCKETS)).astype(np.int64)] > 1
            out.append(pa.table([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]), pa.array([int(counts.sum())])], NODE))
            for depth, node in enumerate(nodes):
                first = np.unique(node, return_index=True)[1]
                total = np.bincount(node, counts, len(first)).astype(np.int64)
                kept = (leaves[depth][first] > 0) & ((total >= least) | (depth + 1 < longest) & shared[leaves[0][first]])
                rows = np.array([leaf[first[kept]] for leaf in leaves[:depth + 1]]).T.tolist()
                out.append(pa.table([pa.array([lang] * len(rows), pa.string()), pa.array([depth + 1] * len(rows), pa.int32()),
                                     pa.array([b" ".join([words[k] for k in row]).decode() for row in rows], pa.string()),
                                     pa.array(total[kept], pa.int64())], NODE))
        return pa.concat_tables(out)
    return run


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, budget: int = 1 << 20,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur at least ``least`` times in their language.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line breaks, and into words at
    white space; no phrase crosses a piece. ``budget`` bounds the different suffixes one task holds.
    Returns ``lang`` (null: ``und``), ``words``, ``phrase`` and ``f``; the phrase of no words counts
    all words of the language. Null texts count as empty, repeated rows count again, other columns
    are not read.
    """
    with_python(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col))
    sizes = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.mapInArrow(_sizes(longest), "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sizes[bucket] = n
    group, parts = _groups(sizes, budget)
    dealt = texts.mapInArrow(_dealt(longest, group, parts), "group long, lang string, words binary, suffixes binary, counts binary")
    nodes = dealt.groupBy("group").applyInArrow(_nodes(longest, least, parts), "lang string, words int, phrase string, f long")
    return nodes.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0))


def _words(phrase: str, start: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, n), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts depend on each other.

    A phrase of 2 to ``longest`` words that occurs ``a`` times (at least ``least``) scores
    floor(1,000,000 * a * a / (l * r)) where a cut leaves parts that occur l and r times; the
    lowest cut counts, of equal ones the first. A phrase inside a longer one that occurs at least
    ``inside_percent`` percent as often is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``, ranked by score, ``a`` and phrase.
    """
    counts = saved(phrase_counts(docs, longest, least, text_col=text_col, lang_col=lang_col), "phrases")
    phrases = counts.where("words > 1").withColumnRenamed("f", "a")
    parts = counts.where(F.col("words").between(1, longest - 1)).select("lang", "phrase", "f")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", _words("phrase", 1, F.col("k")).alias("left"),
        _words("phrase", F.col("k") + 1, F.col("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = (cuts.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).withColumn("below", l * r)
              .withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = (phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .select("lang", _words("phrase", F.col("at"), F.col("size")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    # The best of each part of a language first, so that no task ranks all of its phrases.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
    ranked = own.withColumn("part", part)
    for group in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(counts.where("words = 0").select("lang", F.col("f").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return collocations(table(spark, sf_dir, "documents"))
