"""Column functions on small invented values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ludoteca.functions import money as M
from ludoteca.functions import time as TM
from ludoteca.functions.html import html_parts, html_to_text, text_of


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("path,want", [
    ("inbound/playtime/7/2025-09-01_03-00-37.json", dt.datetime(2025, 9, 1, 3, 0, 37)),
    ("2026-02-28_23-59-59.json", dt.datetime(2026, 2, 28, 23, 59, 59)),
    ("inbound/playtime/7/notes.json", None),
    ("inbound/playtime/7/2025-13-01_00-00-00.json", None),
    (None, None),
])
def test_capture_time(spark, path, want):
    assert one(spark, TM.capture_time, path) == want


@pytest.mark.parametrize("minutes,hours", [(0, 0.0), (1, 0.02), (90, 1.5), (59, 0.98),
                                           (None, None), (10**12, 16666666666.67)])
def test_hours_from_minutes(spark, minutes, hours):
    assert one(spark, TM.hours_from_minutes, minutes, "v long") == hours


def test_minutes_to_hours_reads_text(spark):
    assert one(spark, TM.minutes_to_hours, "125") == 2.08
    assert one(spark, TM.minutes_to_hours, "12x") is None


def test_percent_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (1, 0), (None, 4)], "a long, b long")
    got = [r.p for r in df.select(TM.percent("a", "b").alias("p")).collect()]
    assert got == [3.13, 33.33, None, None]


def test_days_since_uses_utc_dates(spark):
    df = spark.createDataFrame([(1772323199,), (0,)], "s long")  # 2026-02-28 23:59:59 UTC
    got = [r.d for r in df.select(TM.days_since(F.timestamp_seconds("s"), dt.date(2026, 3, 1))
                                  .alias("d")).collect()]
    assert got == [1, 20513]


@pytest.mark.parametrize("text,value", [
    ("$19.99", 19.99), ("19,99€", 19.99), ("R$ 1.234,56", 0.0), ("1,200", 1.2),
    ("¥ 2,480", 2.48), ("1 249 руб.", 1249.0), ("", 0.0), (None, 0.0), ("Free", 0.0),
])
def test_parse_money(spark, text, value):
    assert one(spark, M.parse_money, text) == value


@pytest.mark.parametrize("text,value", [("6.265034", 6.265034), (" 5 ", 5.0), (".5", 0.5),
                                         ("1e5", None), ("abc", None), ("", None), (None, None)])
def test_parse_decimal(spark, text, value):
    assert one(spark, M.parse_decimal, text) == value


def test_convert_and_reconcile(spark):
    df = spark.createDataFrame([(10.0, 0.5, False), (1.005, 1.0, False), (5.0, 2.0, True),
                                (None, 2.0, False), (0.0, 3.0, False)],
                               "p double, r double, f boolean")
    got = df.select(M.convert_currency("p", "r", "f").alias("brl"),
                    M.reconcile_free_flag("p", "f").alias("free")).collect()
    assert [(r.brl, r.free) for r in got] == [(5.0, False), (1.01, False), (0.0, True),
                                             (None, False), (0.0, True)]


PAGE = ("<html><head><style>p {color: red}</style><script>var x = '<b>';</script></head>"
        "<body><!-- hidden --><p>Tom &amp; Jerry&nbsp;&quot;live&quot;</p>\n<p>&#169; 2025"
        " &middot; <b>all</b>\nrights</p><p>unclosed <i>tag</body>")


def test_text_of_drops_markup_scripts_styles_comments():
    got = " ".join(text_of(PAGE).split())
    assert got == "Tom & Jerry \"live\" © 2025 · all rights unclosed tag"
    assert text_of("") is None and text_of(None) is None


def test_html_udfs_agree_with_helper(spark):
    df = spark.createDataFrame([(PAGE,), (None,), ("",), ("<ul><li>OS: Win</li></ul>",)],
                               "h string")
    rows = df.select(html_to_text("h").alias("t"), html_parts("h").alias("p")).collect()
    assert [r.t for r in rows] == [text_of(PAGE), None, None, "OS: Win"]
    assert rows[3].p["items"] == ["OS: Win"]


REQ = ("<strong>Minimum:</strong><br><ul class=\"bb_ul\"><li>Requires a 64-bit processor<br></li>"
       "<li><strong>OS *:</strong> Windows 10, 11<br></li><li><strong>Processor:</strong> "
       "Intel i5<br></li><li><strong>Memory:</strong> 8 GB RAM<br></li>"
       "<li><strong>Hard Drive:</strong> 20 GB<br></li><li><strong>グラフィック:</strong> GTX"
       "</li></ul>")
