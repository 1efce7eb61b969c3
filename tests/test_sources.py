"""File sources, sinks and fetchers on small invented files and replies."""

import datetime as dt
import json
import os
import tempfile

import pytest

from ludoteca.plans.catalog import silver_details


def write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    os.utime(path, (mtime, mtime))


class DictTransport:
    """Replies from a dict; keys missing from it get a 404."""

    def __init__(self, replies):
        self.replies = replies

    def __call__(self, key):
        return self.replies.get(key, (404, ""))


def test_quarantine_routes_failing_rows(spark, sf001):
    from ludoteca.plans.replies import route_store_replies, unwrap_store_replies
    from ludoteca.plans.usage import quarantine_deliveries, snapshot_quality_report
    from ludoteca.sources.tables import read_table
    work = tempfile.mkdtemp(prefix="quarantine-")
    replies = read_table(spark, sf001, "store_replies")
    valid = route_store_replies(replies, f"{work}/replies")
    bad = spark.read.parquet(f"{work}/replies/rows")
    parsed = unwrap_store_replies(replies)
    assert valid.count() == parsed.filter("ok").count() and bad.count() == \
        parsed.filter("not ok").count()
    assert bad.filter("reason is null").count() == 0
    snaps = read_table(spark, sf001, "library_snapshots")
    kept = quarantine_deliveries(snaps, f"{work}/deliveries")
    report = snapshot_quality_report(snaps)
    assert kept.count() + spark.read.parquet(f"{work}/deliveries/rows").count() == report.count()
