"""The Kafka read options built from a read-range table."""

import json

from loglake.sources.kafka import offsets_option


def test_offsets_option():
    rows = [{"topic": "page_views", "partition_id": 1, "start_offset": 10, "end_offset": 20},
            {"topic": "page_views", "partition_id": 0, "start_offset": 0, "end_offset": 5},
            {"topic": "ad_log", "partition_id": 3, "start_offset": 7, "end_offset": 9}]
    assert json.loads(offsets_option(rows, "start_offset")) == {"ad_log": {"3": 7}, "page_views": {"0": 0, "1": 10}}
    assert json.loads(offsets_option(rows, "end_offset"))["page_views"]["1"] == 20
