"""Shards of nearly equal bytes, cut at sampled splitters.

Rows are ordered by a hash of their text, so copies stay together, and cut into ranges at the
quantiles of a size-weighted sample. Ranges that turn out too large, because one text holds
many rows or the sample was off, are subdivided by a hash of the row's id. Exact sizes of these
pieces then decide each piece's shard and its first slot there. No task handles more than one
piece at a time, and only the pieces' table, whose size ``pieces`` bounds, is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from loglake.llm.work import saved, table

SAMPLE_PER_PIECE = 16


def _splitters(rows: DataFrame, total: int, pieces: int) -> list[int]:
    """Quantile boundaries of a size-weighted sample of keys, about 16 for each range."""
    share = F.col("size") * F.lit(float(pieces * SAMPLE_PER_PIECE)) / F.lit(float(total))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = F.floor(share + chance).cast("int")  # a row larger than a sample step is drawn several times
    sample = rows.where(drawn > 0).select("key", F.explode(F.sequence(F.lit(1), drawn)).alias("n"))
    at = [k / pieces for k in range(1, pieces)]
    found = sample.agg(F.percentile_approx("key", at, 100 * pieces)).first()[0] or []
    return sorted(set(found))


def _range_of(key, splitters: list[int]):
    """Position of a key among the splitters, by two short searches instead of one long one."""
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[k:k + step] for k in range(0, len(splitters), step)]
    if not groups:
        return F.lit(0)
    firsts = F.array(*[F.lit(g[0]) for g in groups])
    inner = F.array(*[F.array(*[F.lit(x) for x in g]) for g in groups])
    group = F.size(F.filter(firsts, lambda x: x <= key))
    inside = F.size(F.filter(F.element_at(inner, F.greatest(group, F.lit(1))), lambda x: x <= key))
    return F.when(group == 0, 0).otherwise((group - 1) * step + inside)


def shard_by_bytes(docs: DataFrame, shards: int = 8, pieces: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).
    Rows with a null or repeated id are kept like any other; other columns are not read.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                             F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("key")), "shard-keys")
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    ranged = rows.withColumn("range", _range_of(F.col("key"), _splitters(rows, total, pieces)))
    fair = total / pieces
    # At most `pieces` ranges, and at most `pieces` further parts of those above the fair size.
    parts = (ranged.groupBy("range").agg(F.sum("size").alias("held"))
             .select("range", F.greatest(F.lit(1), F.floor(F.col("held") / fair)).cast("int").alias("parts")))
    split = saved(ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")).cast("int")).drop("parts"), "shard-pieces")

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    layout = (split.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
              .withColumn("middle", F.coalesce(F.sum("held").over(before), F.lit(0)) + F.col("held") / 2)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / total)).cast("int"))
              .withColumn("first_slot", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)))
              .select("range", "part", "shard", "first_slot"))
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id")) - 1
    return (split.join(F.broadcast(layout), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + place).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
