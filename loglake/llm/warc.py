"""WARC archives of pages: writing with repeated payloads stored once, and safe reading.

A page may itself contain what looks like the start of a record. So reading first takes every
magic line as a candidate and links it to where its record would end. Only candidates that the
chain of links reaches from the start of the file are records; others are part of a payload.
Consecutive candidates that link to each other form one run, and pointer jumping doubles the
steps over runs in each round, so a file takes as many rounds as the logarithm of its false
magic lines, and none without them.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loglake.llm.work import saved, table
from loglake.session import new_work_dir

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_shared: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", body_col: str = "html") -> None:
    """Write one record per row to gzipped WARC files in the new folder ``path``.

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with the largest id
    is stored as a response and the others revisit it. A null body is an empty payload. Rows that
    share the largest id are all responses. A row without an id gets a record without one; it can
    revisit another page but is never referred to.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"),
                        F.sha1(body).alias("digest"))
    shared = (rows.where(F.octet_length("body") >= least_shared).groupBy("digest")
              .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1 AND kept IS NOT NULL"))
    shared = saved(shared.select(F.col("digest").alias("same"), "kept"), "shared-payloads")
    rows = rows.join(shared, F.col("digest") == F.col("same"), "left")
    again = F.coalesce(F.col("kept") != F.col("id"), F.col("kept").isNotNull())
    payload = F.when(again, F.lit("")).otherwise(F.col("body").cast("string"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))), line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(again, name(F.col("kept")))), line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(payload)), F.lit("\r\n"), payload)
    rows.select(record).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What stands between magic lines, with its place in the order of its file."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("chunk"), "value"))


def _head(value: Column) -> Column:
    return F.substring_index(value, GAP, 1)


def _field(value: Column, name: str) -> Column:
    found = F.regexp_extract(F.concat(F.lit("\r\n"), _head(value)), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _record_bytes(value: Column) -> Column:
    """Length of the record that starts in a chunk, from after its magic line to after its closing gap."""
    return F.when(F.contains(value, F.lit(GAP)), F.octet_length(_head(value)) + len(GAP)
                  + _field(value, "Content-Length").try_cast("long") + len(GAP))


def _reached(links: DataFrame) -> DataFrame:
    """Runs of candidates that the chain from the file's start enters, and where: file, run, entry."""
    ends = links.groupBy("file", "run").agg(F.max(F.struct("at", "next")).alias("last")).select("file", "run", "last.next")
    targets = links.select(F.col("file").alias("f"), F.col("at").alias("entry"), F.col("run").alias("to"))
    jumps = saved(ends.join(targets, (F.col("file") == F.col("f")) & (F.col("next") == F.col("entry")))
                  .select("file", "run", "to", "entry"), "jumps")
    reached = saved(links.where("at = 0").select("file", "run", F.col("at").alias("entry")), "reached")
    while jumps.limit(1).count():
        onward = jumps.select(F.col("file").alias("f"), F.col("run").alias("from"), F.col("to").alias("then"), F.col("entry").alias("at"))
        more = reached.join(onward, (F.col("file") == F.col("f")) & (F.col("run") == F.col("from"))).select(
            "file", F.col("then").alias("run"), F.col("at").alias("entry"))
        reached = saved(reached.unionByName(more).groupBy("file", "run").agg(F.min("entry").alias("entry")), "reached")
        jumps = saved(jumps.drop("entry").join(onward, (F.col("file") == F.col("f")) & (F.col("to") == F.col("from")))
                      .select("file", "run", F.col("then").alias("to"), F.col("at").alias("entry")), "jumps")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: type, id, url, refers_to and payload (binary).

    Files may be gzipped. A file that does not start with a record, or what follows a damaged
    length, gives no records.
    """
    in_file = Window.partitionBy("file").orderBy("block", "chunk")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    chunks = _chunks(spark, path)
    sizes = chunks.select("file", "block", "chunk", F.octet_length("value").alias("size"), _record_bytes(F.col("value")).alias("record"))
    places = (sizes.withColumn("at", F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC)).where("at IS NOT NULL")
              .withColumn("next", F.col("at") + len(MAGIC) + F.col("record")))
    linked = F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False))
    links = saved(places.withColumn("starts", (~linked).cast("long")).withColumn("run", F.sum("starts").over(in_file))
                  .drop("starts"), "links")

    reached = _reached(links).select(F.col("file").alias("f"), F.col("run").alias("r"), "entry")
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)) & F.col("next").isNotNull()
    owner = F.last(F.when(F.col("real"), F.struct("at", "next")), True).over(in_file)
    marked = (links.join(reached, (F.col("file") == F.col("f")) & (F.col("run") == F.col("r")), "left")
              .withColumn("real", real).withColumn("owner", owner))
    whole = F.col("record") == F.col("size")
    # Chunks that are not simply one whole record: parts of a record with magic lines, or of none.
    odd = saved(marked.where(~(F.col("real") & whole)).select(
        F.col("chunk").alias("odd"), F.when(F.col("at") < F.col("owner.next"), F.col("owner.at")).alias("part_of"))
        .unionByName(marked.where(F.col("real") & whole & (F.col("owner.at") != F.col("at")))
                     .select(F.col("chunk").alias("odd"), F.lit(None).cast("long").alias("part_of"))), "odd-chunks")
    seen = chunks.join(odd, F.col("chunk") == F.col("odd"), "left")
    plain = seen.where(F.col("odd").isNull() & (_record_bytes(F.col("value")) == F.octet_length("value"))).select("value")
    parts = F.array_sort(F.collect_list(F.struct("block", "chunk", "value")))
    joined = (seen.where("part_of IS NOT NULL").groupBy("file", "part_of").agg(parts.alias("parts"))
              .select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    value = F.col("value")
    start = F.octet_length(_head(value)) + len(GAP)
    return plain.unionByName(joined).select(
        _field(value, "WARC-Type").alias("type"), _field(value, "WARC-Record-ID").alias("id"),
        _field(value, "WARC-Target-URI").alias("url"), _field(value, "WARC-Refers-To").alias("refers_to"),
        F.substring(value.cast("binary"), start + 1, _field(value, "Content-Length").cast("int")).alias("payload"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every page's full payload.

    One row per page, also for pages without an id or with an id that others have.
    """
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, sf_dir, "pages"), path)
    number = r"<urn:page:(-?\d+)>"
    records = saved(read_archives(spark, path).select(
        F.regexp_extract("id", number, 1).try_cast("long").alias("page_id"), "type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest")), "records")
    # Only responses that others refer to are joined. They are stored first, so that Spark knows
    # their size and can split a payload with very many revisits.
    referred = records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct()
    kept = saved(records.where("type = 'response'").join(referred, "page_id", "left_semi")
                 .groupBy(F.col("page_id").alias("kept")).agg(F.max(F.struct("bytes", "digest")).alias("full")), "referred-pages")
    own = F.struct("bytes", "digest")
    return records.join(kept, F.col("refers_to") == F.col("kept"), "left").select(
        "page_id", F.coalesce("full", own)["bytes"].alias("payload_bytes"),
        F.coalesce("full", own)["digest"].alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
