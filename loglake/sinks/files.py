"""Files in lake folders: written by Spark or by tasks, read back, and deleted only when owned.

Spark's ``partitionBy`` names folders ``key=value``. So for text it fills a staging folder, whose
parts tasks then move to their place in the lake. Parquet, of which one load may fill thousands of
small folders, goes there directly: each task writes whole Arrow batches with Arrow's Parquet writer.
``write_record_files`` is for SequenceFiles and Avro containers, which Spark cannot write to several
folders, or at all. Tasks keep one file open at a time, under a hidden name until it is whole, and a
repeated task replaces its files. File systems are reached through ``pyarrow.fs`` (local, HDFS, S3,
GCS).
"""

from __future__ import annotations

import os
import posixpath
import urllib.parse
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import avro_codec
from loglake.session import ship_package
from loglake.sinks import formats

_OWNED_ROOTS: dict[str, str] = {}  # path on its file system -> as it was given
STAGING = ".staging"
TASK_BYTES = 16 << 20  # of compressed input for each task of a shuffle

MANIFEST_SCHEMA = T.StructType([
    T.StructField("dir", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _fs(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        local = "/" + root[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), os.path.abspath(local)
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), os.path.abspath(root)


def shuffle_tasks(df: DataFrame) -> int:
    """Number of tasks that share the rows of ``df`` after a shuffle.

    Each task sorts its rows in memory, so a large input takes more tasks than
    ``spark.sql.shuffle.partitions``, which holds where ``pyarrow.fs`` cannot reach the files.
    """
    size = 0
    try:
        for file in df.inputFiles():
            fs, path = _fs(urllib.parse.unquote(file) if file.startswith("file:") else file)
            size += fs.get_file_info(path).size or 0
    except (OSError, ValueError, NotImplementedError):
        size = 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))


def has_committed_data(path: str) -> bool:
    """True when ``path`` is a folder with a commit marker or a visible (non-hidden) entry.

    A folder left behind by a crashed first write holds only hidden working
    entries (``_temporary``) and counts as empty.
    """
    from pyarrow import fs as pafs

    fs, local = _fs(path)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        return False
    entries = fs.get_file_info(pafs.FileSelector(local))
    return any(e.base_name == "_SUCCESS" or not e.base_name.startswith(("_", ".")) for e in entries)


def claim_new_root(root: str) -> str:
    """Create a new output root; it must not exist yet.  Files below it are owned by this run."""
    from pyarrow import fs as pafs

    fs, base = _fs(root)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{root} already exists; writers only fill new roots")
    fs.create_dir(base, recursive=True)
    _OWNED_ROOTS[base.rstrip("/")] = root
    return base


def owned_roots() -> list[str]:
    return sorted(_OWNED_ROOTS)


# ---------------------------------------------------------------- Parquet and text

def write_folders(rows: DataFrame, root: str, form: str, max_rows_per_file: int = 1_000_000,
                  compression: str | None = None) -> DataFrame:
    """Write rows to ``<root>/<dir>/part-*`` as ``fill_folders`` does and return them read back."""
    fill_folders(rows, root, form, max_rows_per_file, compression)
    return read_folders(rows.sparkSession, root, form, T.StructType([f for f in rows.schema if f.name != "dir"]))


def fill_folders(rows: DataFrame, root: str, form: str, max_rows_per_file: int = 1_000_000,
                 compression: str | None = None) -> None:
    """Write rows to ``<root>/<dir>/part-*`` as parquet or text; ``dir`` is a column of the rows.

    Rows are dealt to tasks in ranges of folders, so a folder with many rows is written by several
    tasks and small folders share one.  ``root`` must be new.  ``compression`` names a codec of the
    format (text: gzip, bzip2, ...; parquet: snappy, zstd, ...) other than its default.
    """
    spark = rows.sparkSession
    ship_package(spark)
    claim_new_root(root)
    dealt = _by_folder(rows)
    if form == "parquet":
        def open_file(stream, schema: pa.Schema):
            import pyarrow.parquet as pq

            return pq.ParquetWriter(stream, schema, compression=compression or "snappy")

        (dealt.sortWithinPartitions("dir").mapInArrow(_file_writer(root, "parquet", open_file, max_rows_per_file), MANIFEST_SCHEMA)
         .write.format("noop").mode("overwrite").save())
        return
    writer = dealt.write.partitionBy("dir").option("maxRecordsPerFile", max_rows_per_file).format(form)
    (writer.option("compression", compression) if compression else writer).save(f"{root}/{STAGING}")
    _move_to_place(spark, root)


def _by_folder(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(shuffle_tasks(rows), F.col("dir"), F.xxhash64(*rows.columns))


def _file_writer(root: str, suffix: str, open_file: Callable, max_rows_per_file: int):
    """Task that writes rows sorted by ``dir`` to that folder's files and yields a manifest row for each.

    ``open_file`` takes a stream and the rows' schema and returns a writer of record batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        from pyspark import TaskContext

        fs, top = _fs(root)
        task, written, writer = TaskContext.get().partitionId(), [], None

        def finish() -> None:
            if writer:
                writer.close()
                stream.close()
                fs.move(hidden, f"{top}/{written[-1]['dir']}/{written[-1]['file']}")

        for batch in batches:
            folders, start = pc.run_end_encode(batch.column("dir")), 0
            rows = batch.drop_columns(["dir"])
            for folder, end in zip(folders.values.to_pylist(), folders.run_ends.to_pylist()):
                while start < end:
                    if not writer or written[-1]["dir"] != folder or written[-1]["rows"] >= max_rows_per_file:
                        finish()
                        name = f"part-{task:05d}-{len(written):04d}.{suffix}"
                        written.append({"dir": folder, "file": name, "rows": 0})
                        fs.create_dir(f"{top}/{folder}", recursive=True)
                        hidden = f"{top}/{folder}/.{name}.{uuid.uuid4().hex}"
                        stream = fs.open_output_stream(hidden)
                        writer = open_file(stream, rows.schema)
                    part = rows.slice(start, min(end - start, max_rows_per_file - written[-1]["rows"]))
                    writer.write_batch(part)
                    written[-1]["rows"] += len(part)
                    start += len(part)
        finish()
        if written:
            yield pa.RecordBatch.from_pylist(written)
    return run


def _move_to_place(spark: SparkSession, root: str) -> None:
    """Move every ``dir=<folder>`` of the staging folder to ``<root>/<folder>``, from tasks."""
    from pyarrow import fs as pafs

    fs, top = _fs(root)
    staged = [(e.base_name,) for e in fs.get_file_info(pafs.FileSelector(f"{top}/{STAGING}"))
              if e.type == pafs.FileType.Directory]
    if staged:
        def move(names: Iterator[T.Row]) -> None:
            fs, top = _fs(root)
            for name, in names:
                source, target = f"{top}/{STAGING}/{name}", f"{top}/{urllib.parse.unquote(name.removeprefix('dir='))}"
                if fs.get_file_info(source).type != pafs.FileType.NotFound:  # else an earlier attempt moved it
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                    fs.move(source, target)

        spark.createDataFrame(staged, "name string").repartition(
            spark.sparkContext.defaultParallelism).foreachPartition(move)
    fs.delete_dir(f"{top}/{STAGING}")


def read_folders(spark: SparkSession, root: str, form: str, schema: T.StructType) -> DataFrame:
    """Rows below ``root`` with their folder ``dir``.

    Each table's folder is named to Spark, which otherwise skips names that start with '_'.
    """
    from pyarrow import fs as pafs

    fs, top = _fs(root)
    tables = [f"{root}/{e.base_name}" for e in fs.get_file_info(pafs.FileSelector(top))
              if e.type == pafs.FileType.Directory]
    if not tables:
        return spark.createDataFrame([], T.StructType([T.StructField("dir", T.StringType()), *schema]))
    rows = (spark.read.schema(schema).option("recursiveFileLookup", True).option("lineSep", "\n")
            .format(form).load(tables))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = F.regexp_replace(F.substring_index(path, f"{top}/", -1), "/[^/]*$", "")
    return rows.select(folder.alias("dir"), *schema.fieldNames())


# ---------------------------------------------------------------- SequenceFiles and Avro containers

def write_record_files(df: DataFrame, root: str, kind: str, max_rows_per_file: int = 1_000_000,
                       schema_json: str | None = None) -> DataFrame:
    """Write rows into ``<root>/<dir>/part-*`` files and return the manifest (dir, file, rows).

    ``kind`` is sequence (columns ``key`` long, ``value`` text) or avro (column ``record``, a
    struct of ``schema_json``).  ``root`` must be new; the run owns what it writes there.
    """
    spark = df.sparkSession
    ship_package(spark)
    if kind == "avro":
        df = df.select("dir", avro_codec.encode(avro_codec.parse_schema(schema_json), F.col("record")).alias("record"))
    claim_new_root(root)

    def open_file(stream, schema: pa.Schema):
        return (formats.SequenceFileWriter(stream) if kind == "sequence"
                else formats.AvroContainerWriter(stream, schema_json))

    (_by_folder(df).sortWithinPartitions("dir")
     .mapInArrow(_file_writer(root, "seq" if kind == "sequence" else kind, open_file, max_rows_per_file), MANIFEST_SCHEMA)
     .write.parquet(f"{root}/_manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")


def _read_record_files(spark: SparkSession, root: str, schema: str, parse: Callable[[bytes], list[dict]]) -> DataFrame:
    """Rows that ``parse`` finds in the files of the manifest, with their folder, one file at a time."""
    ship_package(spark)
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest").select("dir", "file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = _fs(root)
        for batch in batches:
            for file in batch.to_pylist():
                with fs.open_input_file(f"{top}/{file['dir']}/{file['file']}") as stream:
                    yield pa.RecordBatch.from_pylist([{"dir": file["dir"], **row} for row in parse(stream.read())])

    return files.repartition(spark.sparkContext.defaultParallelism, "dir", "file").mapInArrow(run, schema)


def read_sequence_folders(spark: SparkSession, root: str) -> DataFrame:
    """(key, value) pairs of the SequenceFiles below ``root`` with their folder."""
    return _read_record_files(spark, root, "dir string, key long, value string", formats.read_sequence_file)


def read_avro_folders(spark: SparkSession, root: str, schema_json: str) -> DataFrame:
    """Records of the Avro containers below ``root``, all written with ``schema_json``, and their folder."""
    blocks = _read_record_files(spark, root, "dir string, records long, data binary", formats.read_container)
    records = avro_codec.decode_block(avro_codec.parse_schema(schema_json), F.col("data"), F.col("records").cast("int"))
    return blocks.select("dir", F.explode(records).alias("record"))


# ---------------------------------------------------------------- deletion

def delete_owned(spark: SparkSession, paths: DataFrame, dry_run: bool = True) -> DataFrame:
    """Delete files listed in ``paths`` (column ``path``) that lie below a root this run created,
    then prune folders left empty up to that root.  Returns each path with ``deleted``.

    Paths outside the run's own roots are never touched; with ``dry_run`` nothing is.
    """
    roots = owned_roots()
    ship_package(spark)
    inside = F.lit(False)
    for r in roots:
        inside = inside | F.col("path").startswith(r + "/")
    indirect = F.col("path").rlike(r"/\.{0,2}(/|\z)")  # '..', '.' or nothing between slashes
    marked = paths.withColumn("_owned", F.coalesce(inside & ~indirect, F.lit(False)))
    if dry_run or not roots:
        return marked.select("path", F.lit(False).alias("deleted"))
    out = T.StructType([T.StructField("path", T.StringType()), T.StructField("deleted", T.BooleanType())])
    given = {r: _OWNED_ROOTS.get(r, r) for r in roots}

    def run(batches):
        from pyarrow import fs as pafs

        systems = {r: _fs(root)[0] for r, root in given.items()}
        for b in batches:
            ps = b.column("path").to_pylist()
            owned = b.column("_owned").to_pylist()
            done = []
            for p, ok in zip(ps, owned):
                if not ok:
                    done.append(False)
                    continue
                top = next(r for r in given if p.startswith(r + "/"))
                fs, parent = systems[top], posixpath.dirname(p)
                try:
                    fs.delete_file(p)
                    done.append(True)
                except FileNotFoundError:
                    done.append(False)
                    continue
                checksum = f"{parent}/.{posixpath.basename(p)}.crc"  # kept beside a file on a local disk
                if fs.get_file_info(checksum).type != pafs.FileType.NotFound:
                    fs.delete_file(checksum)
                while parent.startswith(top + "/"):
                    try:
                        if fs.get_file_info(pafs.FileSelector(parent)):
                            break
                        fs.delete_dir(parent)
                    except (FileNotFoundError, OSError):
                        break
                    parent = posixpath.dirname(parent)
            yield pa.RecordBatch.from_arrays([pa.array(ps, pa.string()), pa.array(done, pa.bool_())],
                                             names=["path", "deleted"])

    report = posixpath.join(roots[0], f"_deletions-{uuid.uuid4().hex[:12]}")
    marked.select("path", "_owned").mapInArrow(run, out).write.parquet(report)
    return spark.read.parquet(report)
