"""File formats written by tasks agree with Hadoop's SequenceFile reader and Java's Avro reader."""

import json
import os

from pyspark.sql import functions as F

from loglake.sinks import files


def test_sequence_files_read_by_hadoop(spark, tmp_root):
    # Made-up records; keys are epoch milliseconds.
    rows = [("page_views/hourly/2024/03/05/13", 1709675112000 + i, f'{{"n": {i}, "t": "é"}}') for i in range(500)]
    rows += [("page_views/hourly/2024/03/05/14", 1709678712000, "")]
    df = spark.createDataFrame(rows, "dir string, key long, value string")
    root = os.path.join(tmp_root, "seq")
    manifest = files.write_record_files(df, root, "sequence")
    assert manifest.agg(F.sum("rows")).first()[0] == len(rows)
    hadoop = spark.sparkContext.sequenceFile(root + "/page_views/hourly/*/*/*/*/*.seq",
                                             "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    assert sorted(hadoop.collect()) == sorted((k, v) for _, k, v in rows)
    back = files.read_sequence_folders(spark, root)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_avro_containers_read_by_java(spark, tmp_root):
    schema = {"type": "record", "name": "R", "fields": [{"name": "a", "type": "long"},
                                                        {"name": "b", "type": ["null", "string"]}]}
    rows = [("t/hourly/2024/03/05/13", (i, None if i % 3 else f"v{i}")) for i in range(300)]
    df = spark.createDataFrame(rows, "dir string, record struct<a:long,b:string>").coalesce(1)
    root = os.path.join(tmp_root, "avro")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # one file holds all records
    files.write_record_files(df, root, "avro", schema_json=json.dumps(schema))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    folder = os.path.join(root, "t/hourly/2024/03/05/13")
    name = [f for f in os.listdir(folder) if f.endswith(".avro")][0]
    jvm = spark.sparkContext._jvm
    reader = jvm.org.apache.avro.file.DataFileReader(jvm.java.io.File(os.path.join(folder, name)),
                                                     jvm.org.apache.avro.generic.GenericDatumReader())
    assert reader.getMetaString("avro.codec") == "deflate"
    seen = 0
    while reader.hasNext():
        rec = json.loads(reader.next().toString())
        assert rec["b"] in (None, f"v{rec['a']}")
        seen += 1
    reader.close()
    assert seen == 300
    back = files.read_avro_folders(spark, root, json.dumps(schema))
    assert sorted((r.dir, tuple(r.record)) for r in back.collect()) == rows


def test_delete_only_owned(spark, tmp_root):
    rows = [("x/1", "a"), ("x/2", "b")]
    df = spark.createDataFrame(rows, "dir string, line string")
    root = os.path.join(tmp_root, "owned")
    files.write_folders(df, root, "text")
    target = [os.path.join(root, "x/1", f) for f in os.listdir(os.path.join(root, "x/1")) if f.startswith("part-")][0]
    foreign = os.path.join(tmp_root, "foreign.txt")
    with open(foreign, "w") as fh:
        fh.write("not ours")
    paths = spark.createDataFrame([(target,), (foreign,)], "path string")
    dry = {r.path: r.deleted for r in files.delete_owned(spark, paths, dry_run=True).collect()}
    assert dry == {target: False, foreign: False} and os.path.exists(target)
    done = {r.path: r.deleted for r in files.delete_owned(spark, paths, dry_run=False).collect()}
    assert done == {target: True, foreign: False}
    assert not os.path.exists(os.path.join(root, "x/1")) and os.path.exists(foreign)


def test_hot_folder_is_split_and_hidden_names_are_read(spark, tmp_root):
    rows = [("_beats/1", f"line {i}") for i in range(5000)] + [("cold/a b+c/1", "only"), ("cold/a b+c/1", "only")]
    df = spark.createDataFrame(rows, "dir string, line string")
    for form in ("text", "parquet"):
        root = os.path.join(tmp_root, form)
        back = files.write_folders(df, root, form, max_rows_per_file=1000)
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
        assert len([f for f in os.listdir(os.path.join(root, "_beats/1")) if f.startswith("part-")]) >= 5
        assert sorted(os.listdir(root)) == ["_beats", "cold"]


def test_compressed_text(spark, tmp_root):
    rows = [("t/1", f"line {i}") for i in range(50)]
    root = os.path.join(tmp_root, "gz")
    back = files.write_folders(spark.createDataFrame(rows, "dir string, line string"), root, "text", compression="gzip")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert all(f.endswith(".txt.gz") for f in os.listdir(os.path.join(root, "t/1")) if f.startswith("part-"))


def test_no_rows(spark, tmp_root):
    none = spark.createDataFrame([], "dir string, line string")
    assert files.write_folders(none, os.path.join(tmp_root, "none"), "text").collect() == []
    assert files.write_folders(none, os.path.join(tmp_root, "no-files"), "parquet").collect() == []


def test_cleanup_applies_only_to_owned_files(spark, sf01):
    from loglake.plans import lake_reports

    dry = lake_reports.daily_cleanup(spark, sf01).collect()
    applied = lake_reports.daily_cleanup(spark, sf01, dry_run=False).collect()
    assert sorted(dry) == sorted(applied) and dry
