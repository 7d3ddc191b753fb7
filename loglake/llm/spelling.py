"""Spelling variants: words one edit apart, found by sorting their rotations.

A word and a terminator are written in a circle and read from every place. Two words that differ
in one letter read the same from just behind that letter up to it, and a word that lacks a letter
reads in full what the other one reads up to that letter. So each reading, without its last letter
or whole, is a key, and near words meet under a key without comparing other pairs. A key is held
by at most one word per letter of the alphabet and one more, so its group is small by nature.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.work import numbered, saved, table, with_python

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MOST_COUNTS = 200_000
LONG_KEY = 64


def _counted(least: int, noise: int):
    """Counts of words per task, sent on whenever many different ones have come together."""
    def batch_of(counts: Counter):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]):
        counts: Counter = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if not text:
                    continue
                start = b"%d:" % doc.as_py() if doc.is_valid else b":"
                for word, n in Counter(RUN.findall(text.encode().lower().decode())).items():
                    if len(word) < least:
                        continue
                    if noise:
                        code = zlib.crc32(start + word.encode())
                        if code % noise == 0:
                            k = code % len(word)
                            word = word[:k] + word[k + 1:]
                            if len(word) < least:
                                continue
                    counts[word] += n
                if len(counts) > MOST_COUNTS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)
    return run


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5, noise: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least ``least_length`` letters and ``least_count`` occurrences: ``word`` and ``n``.

    A word is a maximal run of Latin letters; only A-Z are lower-cased. With ``noise``, about one
    in that many words of a document loses a letter, the same one on every run: planted variants
    to measure a grouping with.
    """
    with_python(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_counted(least_length, noise), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _digests(letters: str) -> list[int]:
    """A 122-bit digest of every prefix, in one pass."""
    a = b = 7
    out = [a << 61 | b]
    for letter in map(ord, letters):
        a, b = (a * 1_000_003 + letter) % ((1 << 61) - 1), (b * 998_244_353 + letter) % ((1 << 61) - 31)
        out.append(a << 61 | b)
    return out


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Keys of a word: whole readings (kind 0) and readings without their last letter (kinds 1 and 2).

    Kind 2 leaves out a letter that follows an equal one; the same shorter word already has a key
    without the first of them. Keys of very long words are digests of their two parts, so a
    word's keys take space in proportion to its length.
    """
    size = len(word)
    before = after = None
    if size > LONG_KEY:
        before, after = _digests(word), _digests(word[::-1])

    def key(end: int, start: int) -> str:
        if end + size - start <= LONG_KEY:
            return f"{word[start:]}\n{word[:end]}"
        return f"{end} {size - start} {before[end]:x} {after[size - start]:x}"
    for k in range(size + 1):
        yield key(k, k), 0
    for k in range(size):
        yield key(k, k + 1), 2 if k and word[k] == word[k - 1] else 1


def _rotated(batches: Iterator[pa.RecordBatch]):
    names = ["key", "kind", "id"]
    for batch in batches:
        keys, kinds, ids = [], [], []
        for word, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for key, kind in rotations(word):
                keys.append(key)
                kinds.append(kind)
                ids.append(number)
            if len(keys) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(kinds, pa.int8()), pa.array(ids, pa.int64())], names)
                keys, kinds, ids = [], [], []
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(kinds, pa.int8()), pa.array(ids, pa.int64())], names)


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words with their variants one insertion, deletion or replacement away.

    ``words`` has ``word`` (unique) and ``n``. A word's form is its near word of largest n (ties:
    the first in code-point order), if that n is at least ``times`` the word's. Returns ``word``,
    ``form``, ``root`` (the end of the chain of forms, the word itself if it has none), ``n``,
    ``n_near`` and ``form_n``. An empty table gives no rows.
    """
    with_python(words.sparkSession)
    # Numbered by count, a near word of smallest number is the form.
    ranked = saved(numbered(words.select("word", "n"), [F.col("n").desc(), F.col("word")], "id"), "words")
    keys = ranked.select("word", "id").repartition("id").mapInArrow(_rotated, "key string, kind tinyint, id long")
    groups = (keys.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("id", "kind"))).alias("held"))
              .where((F.size("held") > 1) & F.exists("held", lambda x: x["kind"] > 0)))

    def near(x):
        # Two letters replace each other; the whole reading is near those that leave out one letter.
        return F.filter("held", lambda y: (y["id"] != x["id"]) & ((x["kind"] > 0) & (y["kind"] > 0) | (x["kind"] + y["kind"] == 1)))
    met = groups.select(F.explode(F.transform("held", lambda x: F.struct(x["id"].alias("id"), near(x)["id"].alias("near")))).alias("w"))
    found = (met.where(F.size("w.near") > 0).groupBy("w.id")
             .agg(F.sum(F.size("w.near")).cast("long").alias("n_near"), F.min(F.get("w.near", F.lit(0))).alias("best")))
    other = ranked.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    formed = ranked.join(found, "id", "left").join(other, "best", "left")
    enough = F.col("form_n") >= times * F.col("n")
    formed = saved(formed.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 *[F.when(enough, F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "forms")

    # Each step doubles the length of the chains that have been followed. Counts grow along a chain, so it ends.
    chains = formed.where("best IS NOT NULL").select("id", F.col("best").alias("to"))
    while True:
        onward = chains.select(F.col("id").alias("to"), F.col("to").alias("next"))
        step = saved(chains.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"),
                                                              F.col("next").isNotNull().alias("moved")), "chains")
        chains = step.drop("moved")
        if not step.where("moved").limit(1).count():
            break
    roots = chains.join(ranked.select(F.col("id").alias("to"), F.col("word").alias("root")), "to").select("id", "root")
    return formed.join(roots, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among all words of the documents, with planted misspellings to find."""
    return spelling_forms(word_counts(table(spark, sf_dir, "documents"), noise=199))
