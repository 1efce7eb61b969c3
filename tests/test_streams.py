"""Streams and incremental loads: results independent of batch splits, replays and restarts."""

import datetime as dt
import glob
import json
import os
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ludoteca.schemas import LANDED_USAGE
from ludoteca.streaming import catalog as SC
from ludoteca.streaming import usage as SU

T0 = dt.datetime(2025, 9, 1, 3, 0, 0)


def usage_row(account, stamp, landed_min, appid, minutes, last=100, two_weeks=None):
    f = f"inbound/playtime/{account}/{stamp}.json"
    return (f, account, T0 + dt.timedelta(minutes=landed_min), appid, minutes, minutes, 0, 0,
            None, last, 0, two_weeks)


# Invented deliveries: account 1 polled three times, the 09-02 file landing late (after
# 09-03) and again as a re-delivery; account 2 has a NULL minutes row.
ROWS = [
    usage_row(1, "2025-09-01_03-00-00", 5, 10, 60),
    usage_row(1, "2025-09-01_03-00-00", 5, 11, 0),
    usage_row(1, "2025-09-03_03-00-00", 10, 10, 90, 300),
    usage_row(1, "2025-09-02_03-00-00", 20, 10, 75, 200),
    usage_row(1, "2025-09-02_03-00-00", 20, 12, 5, 250, 5),
    usage_row(1, "2025-09-02_03-00-00", 40, 10, 75, 200),
    usage_row(2, "2025-09-01_04-00-00", 6, 10, None, None),
    usage_row(2, "2025-09-04_04-00-00", 30, 10, 30, 400, 30),
]


def write_stream_files(spark, rows, folder, start=0):
    """One Parquet file per row group, modified in list order (files land in that order)."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(rows):
        out = os.path.join(folder, f"part-{start + i:03d}")
        spark.createDataFrame(chunk, LANDED_USAGE).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_700_000_000 + start + i,) * 2)
    return folder


def stream_of(spark, folder):
    return (spark.readStream.schema(LANDED_USAGE).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .parquet(folder))


def batch_latest(spark):
    df = SU.latest_usage_rows(spark.createDataFrame(ROWS, LANDED_USAGE))
    from ludoteca.operators.relational import latest_per_key
    return sorted(tuple(r) for r in latest_per_key(df, SU.LATEST_USAGE_KEYS,
                                                   SU.LATEST_USAGE_ORDER).collect())


def test_latest_usage_survives_restart_and_late_files(spark):
    work = tempfile.mkdtemp(prefix="latest-")
    src = f"{work}/in"
    write_stream_files(spark, [ROWS[:2], ROWS[2:4]], src)
    SU.start_latest_usage(stream_of(spark, src), f"{work}/t", f"{work}/ck").awaitTermination()
    write_stream_files(spark, [ROWS[4:6], ROWS[6:]], src, start=2)
    SU.start_latest_usage(stream_of(spark, src), f"{work}/t", f"{work}/ck").awaitTermination()
    got = sorted(tuple(r) for r in SU.read_latest_usage(spark, f"{work}/t").collect())
    assert got == batch_latest(spark)
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[(1, 10)][3] == 90  # the late 09-02 file never replaces the 09-03 capture
    assert by_key[(1, 12)][3] == 5   # a game seen only in the late file is still kept


def test_snapshot_dedup_passes_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="dedup-")
    src = write_stream_files(spark, [ROWS[:3], ROWS[3:5], ROWS[5:]], f"{work}/in")
    SU.start_snapshot_dedup(stream_of(spark, src), f"{work}/sink", f"{work}/seen",
                            f"{work}/ck").awaitTermination()
    schema = spark.createDataFrame(ROWS, LANDED_USAGE).drop("landed_at") \
        .withColumn("first_landed_at", F.lit(None).cast("timestamp")) \
        .select(*SU.DEDUP_COLUMNS).schema
    got = SU.read_deduplicated(spark, f"{work}/sink", schema).collect()
    files = [r.snapshot_file for r in got]
    assert len(got) == 7  # the re-delivered 09-02 file passes nothing
    assert files.count("inbound/playtime/1/2025-09-02_03-00-00.json") == 2


def test_rate_stream_keeps_last_good_quote(spark):
    work = tempfile.mkdtemp(prefix="rates-")
    schema = "quote_id long, currency string, quoted_at timestamp, status int, bid string"
    quotes = [(1, "USD", T0, 200, "5.10"), (2, "USD", T0 + dt.timedelta(days=1), 500, None),
              (3, "EUR", T0, 200, "abc"), (4, "BRL", T0, 404, None),
              (5, "USD", T0 + dt.timedelta(days=2), 200, "5.2"),
              (6, "USD", T0 + dt.timedelta(days=3), 200, "n/a")]
    src = f"{work}/in"
    for i, q in enumerate(quotes):
        spark.createDataFrame([q], schema).coalesce(1).write.parquet(f"{src}/p{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 2)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
              .parquet(src))
    SC.start_rate_latest(stream, f"{work}/t", f"{work}/ck").awaitTermination()
    got = [tuple(r) for r in SC.read_latest_rates(spark, f"{work}/t").collect()]
    assert got == [("USD", T0 + dt.timedelta(days=2), 5.2)]


def land_delivery(root, drop, rows):
    """Write one delivery as a JSON array file, modified at its landing time."""
    f, _, landed = rows[0][0], rows[0][1], rows[0][2]
    path = os.path.join(root, drop, f)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    fields = ["appid", "playtime_forever", "playtime_windows_forever", "playtime_mac_forever",
              "playtime_linux_forever", "playtime_deck_forever", "rtime_last_played",
              "playtime_disconnected", "playtime_2weeks"]
    arr = [{k: v for k, v in zip(fields, r[3:]) if v is not None} for r in rows]
    with open(path, "w", encoding="utf-8") as out:
        json.dump(arr, out)
    ts = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def deliveries(rows):
    out = {}
    for r in rows:
        out.setdefault((r[0], r[2]), []).append(r)
    return sorted(out.items(), key=lambda kv: (kv[0][1], kv[0][0]))


def test_deduplication_reads_earlier_output_only_for_continued_deliveries(spark, tmp_path, monkeypatch):
    from ludoteca.streaming import usage
    read, wanted = [], usage.read_batches
    monkeypatch.setattr(usage, "read_batches", lambda s, path, *a, **k: read.append(path) or wanted(s, path, *a, **k))
    columns = ", ".join(f"{c} long" for c in ("account_id", "appid", *usage.COUNTERS))
    sink, seen = str(tmp_path / "sink"), str(tmp_path / "seen")

    def arrive(batch_id, file, minute, appid):
        row = (file, dt.datetime(2025, 9, 1, 3, minute), 7, appid, *[0] * len(usage.COUNTERS))
        batch = spark.createDataFrame([row], f"snapshot_file string, landed_at timestamp, {columns}")
        usage.pass_first_deliveries(batch, batch_id, sink, seen)

    arrive(0, "f", 1, 1)
    arrive(1, "g", 2, 1)
    arrive(2, "f", 3, 2)  # delivered again: passes nothing
    assert sink not in read
    arrive(3, "f", 1, 1)  # the first delivery goes on, with a row passed before and a new one
    arrive(4, "f", 1, 3)
    assert sink in read
    rows = spark.read.parquet(sink).select("snapshot_file", "appid").collect()
    assert sorted(map(tuple, rows)) == [("f", 1), ("f", 3), ("g", 1)]


def test_latest_usage_sorts_only_rows_dealt_out_by_key(spark):
    work = tempfile.mkdtemp(prefix="latest-")
    spark.createDataFrame(ROWS, LANDED_USAGE).write.parquet(f"{work}/in")
    stream = spark.readStream.schema(LANDED_USAGE).parquet(f"{work}/in")
    query = SU.start_latest_usage(stream, f"{work}/t", f"{work}/ck")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    before_shuffles = plan.split("Exchange ")[-1]
    assert "parquet" in before_shuffles and "Sort" not in before_shuffles
