"""A mix of sources at target weights, with whole copies of documents.

A source's target divided by its size is how often each of its documents should appear, say
1.4 times. The whole part is certain; the rest is a probability, settled by pivotal rounding:
two open documents trade probability, in words, until one of them is at 0 or 1, and the other
goes on. The traded words cancel out, so a source's total stays at its target up to the last
open document. Documents are settled in small random blocks; what each block leaves open meets
in blocks of the next level, a tree that is a few levels high for any number of documents.
At last, one or two documents per source of about the missing size gain or lose a copy, so that a
long document that stayed open does not spoil a small source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglake.llm.work import numbered, saved, table, unused

BLOCK = 200
ITEM = "struct<row:bigint,size:bigint,p:double>"
STATE = f"struct<open:{ITEM},settled:array<struct<row:bigint,extra:int>>>"


def source_targets(rows: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Per source its size and target: shares of the whole by weight, at most ``most`` times its size.

    Weights repeat over the sources in code-point order, null last. What a capped source cannot
    take is shared out again by weight; each pass needs two sums over the sources.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = saved(ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * most), "sources")
    level = -1.0
    while True:
        full = F.col("most") < F.col("weight") * level
        total, held, free = sources.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0)),
                                        F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        new = (total - held) / free if free else level
        if new <= level or not free:
            break
        level = new
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def _let(value: Column, body) -> Column:
    """Use a computed value several times in a higher-order function."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _meet(state: Column, b: Column, seed: int) -> Column:
    """The open document trades words with ``b`` until one of them is settled."""
    a = state["open"]
    words = F.struct((a["p"] * a["size"]).alias("a"), ((1 - a["p"]) * a["size"]).alias("a_left"),
                     (b["p"] * b["size"]).alias("b"), ((1 - b["p"]) * b["size"]).alias("b_left"),
                     (F.pmod(F.xxhash64(a["row"], b["row"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("chance"))

    def trade(w):
        up, down = F.least(w["a_left"], w["b"]), F.least(w["a"], w["b_left"])
        rises = w["chance"] * (up + down) < down
        return F.struct(rises.alias("rises"), F.when(rises, up).otherwise(-down).alias("moved"),
                        F.when(rises, w["a_left"] <= w["b"]).otherwise(w["a"] <= w["b_left"]).alias("a_done"),
                        F.when(rises, w["b"] <= w["a_left"]).otherwise(w["b_left"] <= w["a"]).alias("b_done"))

    def settle(t):
        def done(x, extra):
            return F.struct(x["row"].alias("row"), extra.cast("int").alias("extra"))

        def still(x, change):
            return F.struct(x["row"].alias("row"), x["size"].alias("size"), (x["p"] + change / x["size"]).alias("p"))
        ends = F.concat(F.when(t["a_done"], F.array(done(a, t["rises"]))).otherwise(F.array()),
                        F.when(t["b_done"], F.array(done(b, ~t["rises"]))).otherwise(F.array()))
        rest = F.when(t["a_done"] & t["b_done"], F.lit(None)).when(t["a_done"], still(b, -t["moved"])).otherwise(still(a, t["moved"]))
        return F.struct(rest.alias("open"), F.concat(state["settled"], ends).alias("settled")).cast(STATE)
    return F.when(a.isNull(), F.struct(b.alias("open"), state["settled"].alias("settled")).cast(STATE)).otherwise(
        _let(_let(words, trade), settle))


def pivotal_rounding(items: DataFrame, seed: int = 7) -> DataFrame:
    """Round ``p`` (strictly between 0 and 1) of every row to 0 or 1, keeping each group's sum of size * p.

    ``items`` has ``group``, ``row`` (unique), ``size`` (above 0) and ``p``. Returns ``row`` and
    ``extra`` (0 or 1). Only a group's last open row breaks the sum, by at most half its size.
    """
    counts = saved(items.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "groups")
    now = items.join(counts, "group").withColumn("block", F.pmod(F.xxhash64("row", F.lit(seed)), F.col("blocks"))).drop("blocks")
    blocks = counts.agg(F.max("blocks")).first()[0] or 0
    start = F.struct(F.lit(None).cast(ITEM).alias("open"), F.array().alias("settled")).cast(STATE)
    found = []
    while blocks:
        rows = F.array_sort(F.collect_list(F.struct("row", "size", "p")))
        last = blocks == 1
        level = saved(now.groupBy("group", "block").agg(rows.alias("rows")).select(
            "group", "block", F.aggregate("rows", start, lambda s, x: _meet(s, x, seed)).alias("end"))
            .select("group", "block", "end.*"), "rounded")
        found.append(level.select(F.explode("settled").alias("s")).select("s.*"))
        rest = level.where("open IS NOT NULL")
        if last:
            found.append(rest.select("open.row", F.round("open.p").cast("int").alias("extra")))
            break
        now = rest.select("group", (F.col("block") / BLOCK).cast("long").alias("block"), "open.*")
        blocks = -(-blocks // BLOCK)
    if not found:
        return items.select("row", F.lit(0).alias("extra"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document appears in a mix of the sources, and the numbers behind it.

    A document's size is its number of words (null text: 0); documents without words appear as
    often as their source's share says, rounded down. Returns ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``most``) per row; rows with null or repeated ids are rows like
    any other. The same input gives the same result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
                 .withColumn("row", F.xxhash64("doc_id", "source", "size")), "sizes")
    same = rows.groupBy("row").count().where("count > 1").limit(1).count()
    if same:  # repeated rows need numbers of their own
        rows = numbered(rows.drop("row"), [F.col("doc_id"), F.col("source"), F.col("size")], "row")
        rows = saved(rows, "sizes")
    targets = saved(source_targets(rows, weights, most), "targets").withColumnRenamed("source", "name")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("group", F.xxhash64("name"))
              .withColumn("whole", F.floor(share)).withColumn("p", share - F.floor(share)))
    extra = pivotal_rounding(placed.where("size > 0 AND p > 0").select("group", "row", "size", "p"))
    mix = placed.join(extra, "row", "left").withColumn("copies", F.col("whole") + F.coalesce("extra", F.lit(0)))
    for _ in range(2):
        mix = _closer(saved(mix.select("row", "group", "doc_id", "size", "source_size", "target", "copies"), "copies"), most)
    return mix.select("doc_id", "size", "source_size", "target", "copies")


def _closer(mix: DataFrame, most: int) -> DataFrame:
    """Give or take one copy of the one document per source that brings its total closest to the target."""
    missing = saved(mix.groupBy("group").agg(
        (F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing")), "missing-words")
    may = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    change = (mix.join(missing, "group").where(may & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("missing")))
              .groupBy("group").agg(F.min(F.struct(F.abs(F.abs("missing") - F.col("size")), "row",
                                                   F.signum("missing").cast("int").alias("change"))).alias("best"))
              .select(F.col("best.row").alias("changed"), "best.change"))
    return mix.join(change, F.col("row") == F.col("changed"), "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """The rows of the mix, with all their columns: a row with several copies appears that often."""
    row, task, copies_of = (unused(docs, name) for name in ("mixed_row", "mixed_task", "mixed_copies"))
    numbered_docs = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    # A row number holds the writing task and the place in its output. One array of copies per
    # task is about a byte per row, far smaller than a table of rows to join the texts with.
    copies = mix_sources(numbered_docs, weights, most, row, text_col, source_col).select(
        F.shiftright("doc_id", 33).alias("task"), F.struct("doc_id", F.col("copies").cast("tinyint").alias("n")).alias("copy"))
    by_task = saved(copies.groupBy("task").agg(F.array_sort(F.collect_list("copy")).alias("rows"))
                    .select(F.col("task").alias(task), F.transform("rows", lambda r: r["n"]).alias(copies_of)), "mix")
    place = F.col(row).bitwiseAND(F.lit((1 << 33) - 1)).cast("int")
    return (numbered_docs.join(by_task, F.shiftright(row, 33) == F.col(task))
            .withColumn(copies_of, F.get(copies_of, place)).where(F.col(copies_of) > 0)
            .withColumn(copies_of, F.explode(F.sequence(F.lit(1), F.col(copies_of).cast("int")))).select(*docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from every document."""
    return mix_sources(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
