"""The loader end to end: laws of one run, reruns, a crash before the offsets, and streaming."""

import os

from pyspark.sql import functions as F

from loglake.plans import json_topics


def test_hourly_counts_sum_to_landed(spark, sf001):
    counts = json_topics.hourly_event_counts(spark, sf001)
    landed = json_topics.landed(spark, sf001, ["page_views"]).count()
    assert counts.agg(F.sum("events")).first()[0] == landed
