"""Documents as token sequences of a fixed length, packed by best fit.

A document longer than a sequence is cut into full pieces and one shorter first piece. Each
task packs its own short pieces by best fit, largest first. In such a packing any two sequences
together exceed one sequence, so at most one of a task is half full or less. Sequences of different
tasks are then merged whole, again by best fit. A merged one holds at most one that is more than half
full, so there is use for no more of these than there are half full ones, and the emptiest serve best.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.llm.work import saved, table, with_python

MOST_ITEMS = 1 << 20


@cache
def _encoder(folder: str):
    """The byte-level vocabulary under its faster library; both give the same ids."""
    import base64

    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@cache
def _tokenizer(folder: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _long_space(text: str, run: int = 100_000) -> bool:
    """Whether white space runs so long that the faster library's pattern matcher would give up."""
    return len(text) > run and any(m.end() - m.start() >= run for m in re.finditer(r"\s+", text))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of byte_bpe_50k.json without added special tokens; a special token's own name is that token."""
    if not text:
        return np.zeros(0, "<u4")
    if "<|" in text or _long_space(text):
        return np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids, "<u4")
    return np.array(_encoder(folder).encode_ordinary(text), "<u4")


def _pieces(folder: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                docs, out = part.column(0).to_pylist(), []
                for k, text in enumerate(part.column(1).to_pylist()):
                    ids = np.append(token_ids(text, folder), np.array([end], "<u4"))
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    out += [(docs[k], n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                            for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack largest first, each item where the least room stays: (bin, offset) per item, room per bin."""
    bins, offsets, room = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # bit r is set if a bin has r places left
    for k in np.argsort(-sizes, kind="stable"):
        size = int(sizes[k])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                open_rooms &= ~(1 << left)
        else:
            b, left = len(room), length
            room.append(length)
        bins[k], offsets[k], room[b] = b, length - left, left - size
        if left > size:
            by_room[left - size].append(b)
            open_rooms |= 1 << (left - size)
    return bins, offsets, np.array(room, np.int64)


def _packed(length: int):
    """Pack each task's items. A bin takes the key of its first item, whose row also has what it holds as ``fill``."""
    def run(batches: Iterator[pa.RecordBatch]):
        def pack(keys, sizes):
            bins, offsets, room = best_fit(sizes, length)
            first = np.zeros(len(room), np.int64)
            first[bins[offsets == 0]] = keys[offsets == 0]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(first[bins]), pa.array(offsets), pa.array(np.where(offsets == 0, length - room[bins], 0))],
                ["key", "bin", "offset", "fill"])
        keys, sizes = [], []
        for batch in batches:
            keys.append(batch.column(0).to_numpy())
            sizes.append(batch.column(1).to_numpy())
            if sum(map(len, keys)) >= MOST_ITEMS:
                yield pack(np.concatenate(keys), np.concatenate(sizes))
                keys, sizes = [], []
        if keys:
            yield pack(np.concatenate(keys), np.concatenate(sizes))
    return run


def pack_documents(docs: DataFrame, tokenizers: str, length: int = 1024, end: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence of at most ``length`` tokens.

    A document is its ids and then ``end``; a null text has no ids. ``tokenizers`` is the folder
    with the vocabulary. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; rows with a null or repeated id are packed like any other.
    """
    spark = with_python(docs.sparkSession)
    pieces = saved(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _pieces(tokenizers, length, end), "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("key", F.monotonically_increasing_id()), "pieces")
    items = pieces.where(F.col("length") < length).select("key", F.col("length").alias("size"))
    packed = "key long, bin long, offset long, fill long"
    places = saved(items.mapInArrow(_packed(length), packed), "packed")
    sequences = places.where("fill > 0").select("bin", "fill")
    half_full = sequences.where(F.col("fill") * 2 <= length).count()
    if half_full:
        useful = sequences.orderBy("fill", "bin").limit(2 * half_full)  # all half full ones and as many others
        merged = saved(useful.coalesce(1).mapInArrow(_packed(length), packed), "merged").select(
            F.col("key").alias("inner"), F.col("bin").alias("outer"), F.col("offset").alias("shift"))
        places = places.join(merged, F.col("bin") == F.col("inner"), "left").select(
            "key", F.coalesce("outer", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return pieces.join(places.select("key", "bin", "offset"), "key", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("bin", "key").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
