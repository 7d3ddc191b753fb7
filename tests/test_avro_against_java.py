"""Schema evolution of framed member updates agrees with Java's Avro resolution, frame by frame."""

import json
import os

import pyarrow.parquet as pq

from loglake.plans import avro_topics


def _java_resolve(spark, writer_json, reader_json, body):
    jvm = spark.sparkContext._jvm
    parser = jvm.org.apache.avro.Schema.Parser
    writer = parser().parse(writer_json)
    reader = parser().parse(reader_json)
    datum_reader = jvm.org.apache.avro.generic.GenericDatumReader(writer, reader)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    return json.loads(datum_reader.read(None, decoder).toString())


def test_evolution_matches_java(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    versions = pq.read_table(os.path.join(root, "schema_versions.parquet")).to_pylist()
    writers = {(v["topic"], v["schema_id"]): v["schema_json"] for v in versions}
    latest = max((v for v in versions if v["topic"] == "member_updates"), key=lambda v: v["version"])["schema_json"]
    log = pq.read_table(os.path.join(root, "log_messages.parquet")).to_pylist()
    want = {}
    for r in log:
        v = r["value"]
        if r["topic"] != "member_updates" or v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if ("member_updates", sid) not in writers:
            continue
        try:
            rec = _java_resolve(spark, writers[("member_updates", sid)], latest, v[5:])
        except Exception:
            continue
        header = rec["header"] or {}
        want[(r["partition_id"], r["log_offset"])] = (
            sid, rec["memberId"], rec["timestamp"], rec["action"], rec["channel"], rec["detail"],
            header.get("time"), header.get("guid"))
    got = {(r.partition_id, r.log_offset): (r.writer_schema_id, r.member_id, r.ts, r.action, r.channel, r.detail,
                                            r.header_time, r.header_guid)
           for r in avro_topics.evolve_to_latest_schema(spark, root).collect()}
    assert want and got == want
