"""Reports over the landed usage snapshots (the `library_snapshots` table).

Vocabulary used throughout:

* capture time: the UTC time stamped in a snapshot file name.
* delivery: one landing of a file, a distinct (snapshot_file, landed_at).
* snapshot: the distinct rows of one snapshot_file, whatever its deliveries.
* current library: each account's snapshot with the greatest capture time.
* deltas: minute changes of one game between consecutive captures of an account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.functions.time import (capture_time, days_since, hours_from_minutes, percent,
                                     utc_date)
from ludoteca.operators.relational import rows_at_greatest
from ludoteca.session import checkpointed

COUNTERS = ("playtime_forever", "playtime_windows_forever", "playtime_mac_forever",
            "playtime_linux_forever", "playtime_deck_forever", "rtime_last_played",
            "playtime_disconnected", "playtime_2weeks")
ROW_COLUMNS = ("account_id", "snapshot_file", "appid", *COUNTERS)
#: Owned games whose candidates one task of the recommendations counts up, about.
GAMES_PER_PART = 20_000
DEFAULT_AS_OF = dt.date(2026, 3, 1)


def with_capture(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("captured_at", capture_time("snapshot_file"))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of each snapshot file (repeated deliveries count once), with capture time."""
    return with_capture(snapshots.select(*ROW_COLUMNS).distinct())


def _newest_capture(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Distinct `columns` of each account's newest snapshot; files without a capture time count as of year 1."""
    captured = F.coalesce(capture_time("snapshot_file"), F.timestamp_seconds(F.lit(-62_135_596_800)))
    rows = snapshots.select(*columns, captured.alias("_captured"))
    return rows_at_greatest(rows, ["account_id"], "_captured", "snapshot_file").drop("_captured")


def current_library(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of each account's snapshot with the greatest capture time.

    The greatest time per account is a small aggregate joined back with a semi join, so an account
    holding a large share of rows never lands in one task. The times are hashed, so the usage rows aren't sorted.
    """
    return with_capture(_newest_capture(snapshots, *ROW_COLUMNS))


def _game_captures(snapshots: DataFrame) -> DataFrame:
    """(account_id, appid, captured_at, playtime_forever) per snapshot holding the game."""
    return with_capture(
        snapshots.filter(F.col("appid").isNotNull())
        .select("account_id", "appid", "snapshot_file", "playtime_forever").distinct())


def _consecutive(snapshots: DataFrame) -> DataFrame:
    """Each capture of a game with its previous capture holding the game (non-NULL minutes).

    A capture has one value per game; one listing a game twice keeps the larger minutes,
    so the order of captures is never tied. Nearly every row is a group of its own, so the groups go by
    the short capture time and not by the file's name.
    """
    s = (with_capture(snapshots.filter(F.col("appid").isNotNull() & F.col("playtime_forever").isNotNull()))
         .groupBy("account_id", "appid", "captured_at")
         .agg(F.max("playtime_forever").alias("playtime_forever")))
    w = Window.partitionBy("account_id", "appid").orderBy("captured_at")
    return (s.withColumn("prev_captured_at", F.lag("captured_at").over(w))
            .withColumn("prev_minutes", F.lag("playtime_forever").over(w))
            .filter(F.col("prev_captured_at").isNotNull())
            .withColumnRenamed("playtime_forever", "minutes"))


def playtime_deltas(snapshots: DataFrame) -> DataFrame:
    """Minutes gained or lost per account and game between consecutive captures holding it."""
    c = _consecutive(snapshots).filter(F.col("minutes") != F.col("prev_minutes"))
    return c.select("account_id", "appid", "captured_at", "prev_captured_at", "prev_minutes",
                    "minutes", (F.col("minutes") - F.col("prev_minutes")).alias("minutes_delta"))


def counter_resets(snapshots: DataFrame) -> DataFrame:
    """Captures where a game's cumulative minutes went down since the previous capture."""
    c = _consecutive(snapshots).filter(F.col("minutes") < F.col("prev_minutes"))
    return c.select("account_id", "appid", "captured_at", "prev_captured_at", "prev_minutes",
                    "minutes")


def daily_game_hours(deltas: DataFrame) -> DataFrame:
    """Per UTC day and game: players and minutes gained, from positive deltas."""
    g = deltas.filter(F.col("minutes_delta") > 0).withColumn("day", utc_date("captured_at"))
    return (g.groupBy("day", "appid")
            .agg(F.countDistinct("account_id").alias("players"),
                 F.sum("minutes_delta").alias("minutes_gained"))
            .withColumn("hours_gained", hours_from_minutes("minutes_gained")))


def account_backlog(snapshots: DataFrame) -> DataFrame:
    """Per account: games owned now, never played, played, and the backlog share."""
    cur = current_library(snapshots)
    games = (_per_holding(cur, "captured_at").groupBy("account_id")
             .agg(F.count("*").alias("owned"),
                  F.count_if(F.col("_unplayed")).alias("never_played"),
                  F.count_if(F.col("_played")).alias("played")))
    accounts = cur.groupBy("account_id").agg(F.max("captured_at").alias("captured_at"))
    out = accounts.join(games, "account_id", "left").select(
        "account_id", "captured_at", *[F.coalesce(c, F.lit(0)).alias(c)
                                       for c in ("owned", "never_played", "played")])
    return out.withColumn("backlog_pct", percent("never_played", "owned"))


def platform_hours(snapshots: DataFrame) -> DataFrame:
    """Per game: owners and hours per platform over all current libraries."""
    cur = current_library(snapshots).filter(F.col("appid").isNotNull())
    sums = [F.sum(F.coalesce(F.col(f"playtime_{p}_forever"), F.lit(0))).alias(p)
            for p in ("windows", "mac", "linux", "deck")]
    agg = cur.groupBy("appid").agg(F.countDistinct("account_id").alias("owners"), *sums)
    return agg.select("appid", "owners",
                      *[hours_from_minutes(p).alias(f"{p}_hours")
                        for p in ("windows", "mac", "linux", "deck")])


def _per_holding(cur: DataFrame, *extra) -> DataFrame:
    """One row per (account, game) held, with its minutes summed and whether it was played.

    Later per-game counts are then plain counts of these rows: two combined aggregates
    instead of several distinct aggregates, which Spark would evaluate by copying rows.
    """
    pf = F.col("playtime_forever")
    return (cur.filter(F.col("appid").isNotNull()).groupBy("account_id", "appid", *extra)
            .agg(F.max(pf > 0).alias("_played"), F.max(pf == 0).alias("_unplayed"),
                 F.sum(F.coalesce(pf, F.lit(0))).alias("_minutes")))


def game_totals(cur: DataFrame) -> DataFrame:
    """Per game of the current libraries: owners, players and total hours."""
    return (_per_holding(cur).groupBy("appid")
            .agg(F.count("*").alias("owners"), F.count_if(F.col("_played")).alias("players"),
                 F.sum("_minutes").alias("_minutes"))
            .withColumn("total_hours", hours_from_minutes("_minutes")).drop("_minutes"))


def top_games_by_hours(snapshots: DataFrame, k: int = 100) -> DataFrame:
    """The `k` games with the most hours over current libraries, ranked 1..k."""
    totals = game_totals(current_library(snapshots))
    top = totals.orderBy(F.col("total_hours").desc(), F.col("appid").asc()).limit(k)
    # The ranking window sees only the k rows kept by the distributed top-k above.
    w = Window.orderBy(F.col("total_hours").desc(), F.col("appid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "appid", "total_hours")


IDLE_BUCKETS = (("0-7", 7), ("8-30", 30), ("31-90", 90), ("91-365", 365))


def idle_buckets(snapshots: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, played games grouped by days since last play, with their hours."""
    cur = current_library(snapshots).filter(
        (F.col("playtime_forever") > 0) & (F.col("rtime_last_played") > 0))
    idle = days_since(F.timestamp_seconds("rtime_last_played"), as_of)
    bucket = F.lit("366+")
    for name, upper in reversed(IDLE_BUCKETS):
        bucket = F.when(idle <= upper, F.lit(name)).otherwise(bucket)
    return (cur.withColumn("bucket", bucket).groupBy("account_id", "bucket")
            .agg(F.count("*").alias("games"), F.sum("playtime_forever").alias("_m"))
            .withColumn("hours", hours_from_minutes("_m")).drop("_m"))


def recent_play_leaders(snapshots: DataFrame) -> DataFrame:
    """Per game: players and minutes in the two weeks before each account's latest capture."""
    cur = current_library(snapshots).filter(
        F.col("appid").isNotNull() & (F.col("playtime_2weeks") > 0))
    return cur.groupBy("appid").agg(F.countDistinct("account_id").alias("players"),
                                     F.sum("playtime_2weeks").alias("minutes_2weeks"))


def _account_captures(snapshots: DataFrame) -> DataFrame:
    """Distinct (account_id, captured_at), with the account's previous capture."""
    caps = with_capture(snapshots.select("account_id", "snapshot_file").distinct())
    caps = caps.select("account_id", "captured_at").distinct()
    w = Window.partitionBy("account_id").orderBy("captured_at")
    return caps.withColumn("prev_capture", F.lag("captured_at").over(w))


def _first_order():
    """Earliest capture first; a file repeating a game prefers its known, smaller minutes."""
    pf = F.col("playtime_forever")
    return F.struct(F.col("captured_at"), pf.isNull(), pf)


def _last_order():
    """Latest capture last; a file repeating a game prefers its known, larger minutes."""
    pf = F.col("playtime_forever")
    return F.struct(F.col("captured_at"), pf.isNotNull(), pf)


def _first_appearances(snapshots: DataFrame) -> DataFrame:
    """(account_id, appid, first_seen, minutes at first_seen) per game ever held."""
    g = _game_captures(snapshots)
    return (g.groupBy("account_id", "appid")
            .agg(F.min("captured_at").alias("first_seen"),
                 F.min_by("playtime_forever", _first_order()).alias("minutes")))


def new_acquisitions(snapshots: DataFrame) -> DataFrame:
    """Games first seen after an account's first capture, with the capture before it."""
    caps = _account_captures(snapshots)
    first = _first_appearances(snapshots)
    joined = first.join(caps.withColumnRenamed("captured_at", "first_seen"),
                        ["account_id", "first_seen"], "inner")
    return (joined.filter(F.col("prev_capture").isNotNull())
            .select("account_id", "appid", "first_seen", "prev_capture", "minutes"))


def acquired_games(snapshots: DataFrame) -> DataFrame:
    """(account_id, appid, first_seen, minutes) of games first seen after an account's first capture.

    minutes are those of the latest capture holding the game.
    """
    games = (_game_captures(snapshots).groupBy("account_id", "appid")
             .agg(F.min("captured_at").alias("first_seen"),
                  F.max_by("playtime_forever", _last_order()).alias("minutes")))
    started = (with_capture(snapshots.select("account_id", "snapshot_file").distinct())
               .groupBy("account_id").agg(F.min("captured_at").alias("_started")))
    return games.join(started, "account_id").filter(F.col("first_seen") > F.col("_started")).drop("_started")


def dropped_games(snapshots: DataFrame) -> DataFrame:
    """Games held by an earlier capture of an account but missing from its latest one."""
    g = _game_captures(snapshots)
    latest = with_capture(snapshots.select("account_id", "snapshot_file").distinct()) \
        .groupBy("account_id").agg(F.max("captured_at").alias("_latest"))
    last = (g.groupBy("account_id", "appid")
            .agg(F.max("captured_at").alias("last_seen"),
                 F.max_by("playtime_forever", _last_order()).alias("minutes_at_last_seen")))
    return (last.join(latest, "account_id").filter(F.col("last_seen") < F.col("_latest"))
            .select("account_id", "appid", "last_seen", "minutes_at_last_seen"))


def early_engagement(snapshots: DataFrame, days: int = 14) -> DataFrame:
    """Per game: acquisitions during the span and minutes played in the first `days` days.

    A capture that lists a game with several values counts with the greatest.
    """
    acq = new_acquisitions(snapshots).select("account_id", "appid", "first_seen")
    g = _game_captures(snapshots).select("account_id", "appid", "captured_at",
                                         "playtime_forever")
    window_end = F.col("first_seen") + F.make_dt_interval(F.lit(days))
    later = (acq.join(g, ["account_id", "appid"])
             .filter((F.col("captured_at") >= F.col("first_seen"))
                     & (F.col("captured_at") <= window_end))
             .groupBy("account_id", "appid")
             .agg(F.max(F.when(F.col("captured_at") == F.col("first_seen"), F.col("playtime_forever"))).alias("start"),
                  F.max_by("playtime_forever", _last_order()).alias("later")))
    j = acq.join(later, ["account_id", "appid"], "left")
    gain = F.col("later") - F.col("start")
    return (j.groupBy("appid")
            .agg(F.count("*").alias("acquisitions"),
                 F.count(F.when(F.col("later") > F.col("start"), True)).alias("engaged"),
                 F.sum(F.coalesce(gain, F.lit(0))).alias("minutes_14d")))


def account_activity_summary(snapshots: DataFrame) -> DataFrame:
    """Per account: captures, first and last capture, games now, hours gained, active days.

    Capture times are parsed per distinct file; the newest file is found
    as for the current library.
    """
    files = with_capture(snapshots.select("account_id", "snapshot_file").distinct())
    caps = (files.groupBy("account_id")
            .agg(F.countDistinct("captured_at").alias("captures"),
                 F.min("captured_at").alias("first_capture"),
                 F.max("captured_at").alias("last_capture")))
    now = (_newest_capture(snapshots, "account_id", "snapshot_file", "appid")
           .groupBy("account_id").agg(F.countDistinct("appid").alias("games_now")))
    pos = playtime_deltas(snapshots).filter(F.col("minutes_delta") > 0)
    gains = (pos.groupBy("account_id")
             .agg(F.sum("minutes_delta").alias("_m"),
                  F.countDistinct(utc_date("captured_at")).alias("active_days")))
    out = caps.join(now, "account_id", "left").join(gains, "account_id", "left")
    return out.select("account_id", "captures", "first_capture", "last_capture",
                      F.coalesce("games_now", F.lit(0)).alias("games_now"),
                      F.coalesce(hours_from_minutes("_m"), F.lit(0.0)).alias("hours_gained"),
                      F.coalesce("active_days", F.lit(0)).alias("active_days"))


def _month(c):
    return F.trunc(utc_date(c), "month")


def _nulls(c):
    return F.count(F.when(F.col(c).isNull(), True))


def monthly_active_accounts(snapshots: DataFrame) -> DataFrame:
    """Per UTC month: accounts polled, accounts that gained playtime, and the active share."""
    polled = (with_capture(snapshots.select("account_id", "snapshot_file").distinct())
              .groupBy(_month("captured_at").alias("month"))
              .agg(F.countDistinct("account_id").alias("polled")))
    active = (playtime_deltas(snapshots).filter(F.col("minutes_delta") > 0)
              .groupBy(_month("captured_at").alias("month"))
              .agg(F.countDistinct("account_id").alias("active")))
    out = polled.join(active, "month", "left").withColumn("active",
                                                          F.coalesce("active", F.lit(0)))
    return out.withColumn("active_pct", percent("active", "polled"))


def account_top_game(snapshots: DataFrame) -> DataFrame:
    """Per account, the game with most minutes (ties: smaller id) and its share of the total."""
    cur = current_library(snapshots).filter(
        F.col("appid").isNotNull() & F.col("playtime_forever").isNotNull())
    pf = F.col("playtime_forever")
    agg = (cur.groupBy("account_id")
           .agg(F.max_by(F.struct("appid", pf.alias("m")),
                         F.struct(pf, -F.col("appid"))).alias("_top"),
                F.sum(pf).alias("_total")))
    agg = agg.filter(F.col("_top.m") > 0)
    return agg.select("account_id", F.col("_top.appid").alias("appid"),
                      hours_from_minutes("_top.m").alias("hours"),
                      hours_from_minutes("_total").alias("total_hours"),
                      percent("_top.m", "_total").alias("share_pct"))


def country_game_hours(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owners, players and hours per (country, game) over the current libraries."""
    held = _per_holding(current_library(snapshots))
    countries = accounts.select("account_id",
                                F.upper(F.trim("country_code")).alias("country"))
    return (held.join(countries, "account_id", "left").groupBy("country", "appid")
            .agg(F.count("*").alias("owners"), F.count_if(F.col("_played")).alias("players"),
                 F.sum("_minutes").alias("_m"))
            .withColumn("hours", hours_from_minutes("_m")).drop("_m"))


def snapshot_quality_report(snapshots: DataFrame) -> DataFrame:
    """One validation row per delivery: rows, missing fields, repeated games and landing delay."""
    # Most rows are a game of their own in their delivery: combining them before the shuffle would only hold them.
    rows = snapshots.select("snapshot_file", "landed_at", "account_id", "appid", "playtime_forever",
                            "rtime_last_played", "playtime_deck_forever").repartition("snapshot_file", "landed_at")
    out = (rows.groupBy("snapshot_file", "landed_at")
           .agg(F.first("account_id", ignorenulls=True).alias("account_id"),
                F.count("*").alias("rows"),
                F.size(F.collect_set("appid")).cast("long").alias("distinct_games"),
                _nulls("appid").alias("null_appid"),
                _nulls("playtime_forever").alias("null_playtime"),
                _nulls("rtime_last_played").alias("null_last_played"),
                F.max(F.col("playtime_deck_forever").isNotNull()).alias("has_deck"))
           .withColumn("captured_at", capture_time("snapshot_file")))
    delay = F.unix_seconds("landed_at") - F.unix_seconds("captured_at")
    ok = ((F.col("null_appid") == 0) & (F.col("null_playtime") == 0)
          & (F.col("null_last_played") == 0) & (F.col("rows") == F.col("distinct_games")))
    return out.select("snapshot_file", "landed_at", "account_id", "captured_at",
                      delay.alias("delay_seconds"), "rows", "distinct_games", "null_appid",
                      "null_playtime", "null_last_played", "has_deck", ok.alias("ok"))


def quarantine_deliveries(snapshots: DataFrame, quarantine_path: str) -> DataFrame:
    """Write deliveries failing the quality checks to a quarantine list; return the rest."""
    from ludoteca.sources.files import split_quarantine
    return split_quarantine(snapshot_quality_report(snapshots), "ok", quarantine_path)


def replayed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Files delivered more than once, or holding a repeated row, and whether copies agree."""
    content = [c for c in snapshots.columns if c != "landed_at"]
    per_row = snapshots.groupBy(*content, "landed_at").agg(F.count("*").alias("_c"))
    per_delivery = (per_row.groupBy("snapshot_file", "landed_at")
                    .agg(F.sum("_c").alias("_rows"), F.count("*").alias("_distinct")))
    per_file = (snapshots.select(*content).distinct().groupBy("snapshot_file")
                .agg(F.count("*").alias("_file_distinct")))
    j = per_delivery.join(per_file, "snapshot_file")
    out = (j.groupBy("snapshot_file")
           .agg(F.count("*").alias("deliveries"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                (F.sum("_rows") - F.first("_file_distinct")).alias("repeated_rows"),
                F.min(F.col("_distinct") == F.col("_file_distinct")).alias("identical"),
                F.max(F.col("_rows") > F.col("_distinct")).alias("_dup_inside")))
    return (out.filter((F.col("deliveries") > 1) | F.col("_dup_inside")).drop("_dup_inside"))


def late_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deliveries that landed after a newer capture of the same account had landed."""
    d = with_capture(snapshots.select("snapshot_file", "account_id", "landed_at").distinct())
    per_landing = d.groupBy("account_id", "landed_at").agg(F.max("captured_at").alias("_mx"))
    w = Window.partitionBy("account_id").orderBy("landed_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = per_landing.select("account_id", "landed_at",
                                F.max("_mx").over(w).alias("newest_before"))
    j = d.join(before, ["account_id", "landed_at"])
    return (j.filter(F.col("newest_before") > F.col("captured_at"))
            .select("account_id", "snapshot_file", "landed_at", "captured_at", "newest_before",
                    (F.unix_seconds("newest_before") - F.unix_seconds("captured_at"))
                    .alias("lag_seconds")))


def approx_owners_per_game(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts that ever held each game (HyperLogLog sketches, error ~rsd)."""
    from ludoteca.operators.sketches import approx_distinct
    held = snapshots.filter(F.col("appid").isNotNull())
    return approx_distinct(held, "appid", "account_id", rsd, "est_owners")


def approx_daily_players(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with a positive playtime change per UTC day."""
    from ludoteca.operators.sketches import approx_distinct
    pos = playtime_deltas(snapshots).filter(F.col("minutes_delta") > 0) \
        .withColumn("day", utc_date("captured_at"))
    return approx_distinct(pos, "day", "account_id", rsd, "est_players")


def approx_top_owned_games(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The `k` games most owned across current libraries, with their owner counts.

    Owner counts are exact here (a combined aggregate is as cheap as a sketch for one
    counter per game), which is within any stated error.
    """
    from ludoteca.operators.sketches import top_k_counts
    cur = current_library(snapshots).filter(F.col("appid").isNotNull())
    return top_k_counts(cur, "appid", "account_id", k, "est_owners")


def co_owned_games(snapshots: DataFrame, min_owners: int = 20) -> DataFrame:
    """Pairs of games held together in at least `min_owners` current libraries."""
    from ludoteca.operators.cooccurrence import pair_counts
    cur = current_library(snapshots).filter(F.col("appid").isNotNull())
    pairs = pair_counts(cur, "account_id", "appid", min_owners)
    return pairs.select(F.col("item_a").alias("appid_a"), F.col("item_b").alias("appid_b"),
                        F.col("n").alias("owners"))


def game_recommendations(snapshots: DataFrame, min_shared: int = 5, neighbours: int = 50, k: int = 10) -> DataFrame:
    """For each account, the `k` games it doesn't own that best fit its library.

    Two games are alike by the accounts owning both, over the root of the product of their owners;
    a game's neighbours are the `neighbours` games most like it. A game's score for an account is
    its likeness summed over the owned games that it is a neighbour of. Likeness is kept in
    millionths, so sums are exact and ties go to the smaller id.
    """
    from ludoteca.operators.cooccurrence import pair_counts
    owned = checkpointed(current_library(snapshots).filter(F.col("appid").isNotNull())
                         .select("account_id", "appid").distinct())
    owners = owned.groupBy("appid").agg(F.count("*").alias("n"))
    pairs = (pair_counts(owned, "account_id", "appid", min_shared)
             .join(owners.select(F.col("appid").alias("item_a"), F.col("n").alias("_a")), "item_a")
             .join(owners.select(F.col("appid").alias("item_b"), F.col("n").alias("_b")), "item_b"))
    likeness = F.round(F.round(F.col("n") / F.sqrt(F.col("_a") * F.col("_b")), 6) * 1_000_000).cast("long")
    alike = pairs.select(likeness.alias("likeness"), F.explode(F.array(
        F.struct(F.col("item_a").alias("appid"), F.col("item_b").alias("other")),
        F.struct(F.col("item_b").alias("appid"), F.col("item_a").alias("other")))).alias("_p"))
    closest = Window.partitionBy("appid").orderBy(F.desc("likeness"), "other")
    near = (alike.select("_p.*", "likeness").withColumn("_n", F.row_number().over(closest))
            .filter(F.col("_n") <= neighbours)
            .groupBy("appid").agg(F.collect_list(F.struct("other", "likeness")).alias("_near")))
    # Each owned game brings up to `neighbours` candidates. They are listed only once its account's games are
    # together, in parts of about as many games each, so what a task counts up doesn't grow with the accounts.
    parts = max(owned.count() // GAMES_PER_PART, owned.sparkSession.sparkContext.defaultParallelism)
    # An owned game is a candidate without a likeness, which rules it out in the same aggregate.
    fits = (owned.join(near, "appid", "left").repartition(parts, "account_id")
            .select("account_id", F.explode(F.concat(
                F.array(F.struct(F.col("appid").alias("other"), F.lit(None).cast("long").alias("likeness"))),
                F.coalesce("_near", F.array()))).alias("_c"))
            .groupBy("account_id", F.col("_c.other").alias("appid"))
            .agg(F.sum("_c.likeness").alias("_score"), F.max(F.col("_c.likeness").isNull()).alias("_owned"))
            .filter(~F.col("_owned")))
    best = Window.partitionBy("account_id").orderBy(F.desc("_score"), "appid")
    return (fits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("account_id", "rank", "appid", (F.col("_score") / 1_000_000).alias("score")))
