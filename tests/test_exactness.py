"""Rounding, split deliveries, late files and broken replies, on rows made up for the tests."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludoteca.functions.html import text_of
from ludoteca.functions.money import convert_currency
from ludoteca.functions.time import half_up_ratio, percent
from ludoteca.plans.replies import unwrap_store_replies
from ludoteca.plans.usage import early_engagement
from ludoteca.schemas import TABLE_SCHEMAS
from ludoteca.streaming.usage import pass_first_deliveries

TIME = dt.datetime(2026, 1, 5, 12)


def snapshots(spark, rows):
    schema = TABLE_SCHEMAS["library_snapshots"]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_values_are_rounded_once(spark):
    one = spark.range(1)
    row = one.select(percent(F.lit(50), F.lit(1000003)).alias("a"), percent(F.lit(1), F.lit(0)).alias("b"),
                     percent(F.lit(1), F.lit(8)).alias("c"),
                     convert_currency(F.lit(0.01), F.lit(0.49996), F.lit(False)).alias("d"),
                     half_up_ratio(F.lit(Decimal("24.99")) * 120, F.lit(Decimal("272"))).alias("e")).first()
    assert tuple(row) == (0.0, None, 12.5, 0.0, 11.03)


@pytest.mark.parametrize("size", [1, 2, 6])
def test_deliveries_may_be_split_over_batches(spark, tmp_path, size):
    rows = [{"snapshot_file": "a", "account_id": 1, "appid": k, "landed_at": TIME} for k in (1, 2, 2, 3)]
    rows += [{"snapshot_file": "a", "account_id": 1, "appid": k, "landed_at": TIME + dt.timedelta(days=1)} for k in (1, 4)]
    for batch, at in enumerate(range(0, len(rows), size)):
        pass_first_deliveries(snapshots(spark, rows[at : at + size]), batch, f"{tmp_path}/sink", f"{tmp_path}/seen")
    assert sorted(r.appid for r in spark.read.parquet(f"{tmp_path}/sink").collect()) == [1, 2, 3]


def test_text_after_a_reply_makes_it_malformed(spark):
    whole = '{"5": {"success": true, "data": {"steam_appid": 5}}}'
    bodies = [whole, whole + " and more", whole + "," + whole, whole[:-3], "<html>", ""]
    rows = [(k, 5, TIME, 200, body) for k, body in enumerate(bodies)]
    replies = spark.createDataFrame(rows, "request_id long, appid long, requested_at timestamp, status int, body string")
    assert [r.reason for r in unwrap_store_replies(replies).orderBy("request_id").collect()] == [None, *["malformed"] * 4, "empty"]


def test_markup_never_reaches_the_text():
    assert text_of("I <3 you") == "I <3 you"
    assert text_of("hello <b") == "hello"
    assert text_of("x<!-- foo") == "x"
    assert text_of('y<div class="x>text') == "y"
    assert text_of("<p>a<!-- c -->b</p>") == "a b"


def test_engagement_counts_the_greatest_value_of_a_capture(spark):
    """Made-up captures: a game bought after the first one is listed with 10 and with 50 minutes."""
    columns = "snapshot_file string, account_id long, landed_at timestamp, appid long, playtime_forever long"
    day = "inbound/playtime/1/2025-09-{:02d}_03-00-00.json".format
    at = dt.datetime(2025, 9, 9)
    rows = [(day(1), 1, at, 7, 5), (day(2), 1, at, 8, 10), (day(2), 1, at, 8, 50)]
    assert [tuple(row) for row in early_engagement(spark.createDataFrame(rows, columns)).collect()] == [(8, 1, 0, 0)]
