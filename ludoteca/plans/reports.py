"""Reports that join current libraries to current catalog documents and rates.

Per-game attributes come from the small current-document table; the join with
library rows is an equi-join on the game id that adaptive execution broadcasts
when the measured catalog side is small and splits when a popular game is skewed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.functions.catalog import first_publisher, size_gb
from ludoteca.functions.money import FALLBACK_RATE, convert_currency, minor_to_major
from ludoteca.functions.time import half_up_ratio, hours_from_minutes, utc_date
from ludoteca.plans.catalog import catalog_history_scd2, current_documents, hardware_requirements
from ludoteca.plans.rates import DEFAULT_RATE_DAY, day_replies, rates_on
from ludoteca.plans.usage import acquired_games, current_library, game_totals

# The release year: four digits after ', ' at the end of the text, or before '年'.
RELEASE_YEAR = r"(?:, (\d{4})\s*$)|(?:(\d{4})年)"


def _owned(snapshots: DataFrame) -> DataFrame:
    return current_library(snapshots).filter(F.col("appid").isNotNull())


def _attributes(docs: DataFrame, fields, **cols) -> DataFrame:
    cur = current_documents(docs, fields)
    return cur.select(F.col("steam_appid").alias("appid"),
                      *[c.alias(name) for name, c in cols.items()])


def _per_group(rows: DataFrame, group: str, minutes: str = "playtime_forever") -> DataFrame:
    return (rows.groupBy(group)
            .agg(F.countDistinct("appid").alias("games"),
                 F.countDistinct("account_id").alias("owners"),
                 F.sum(F.coalesce(F.col(minutes), F.lit(0))).alias("_m"))
            .withColumn("hours", hours_from_minutes("_m")).drop("_m"))


def game_reach(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per owned game: owners, players, total hours and its current name."""
    totals = game_totals(current_library(snapshots))
    names = _attributes(docs, ["name"], name=F.col("data.name"))
    return totals.join(names, "appid", "left").select("appid", "name", "owners", "players",
                                                       "total_hours")


def release_year_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Hours and owned games per release year parsed from free-text release dates."""
    text = F.col("data.release_date.date")
    year = F.coalesce(F.nullif(F.regexp_extract(text, RELEASE_YEAR, 1), F.lit("")),
                      F.nullif(F.regexp_extract(text, RELEASE_YEAR, 2), F.lit("")))
    years = _attributes(docs, ["release_date"], release_year=year.cast("int"))
    rows = current_library(snapshots).join(years, "appid", "left")
    return _per_group(rows, "release_year")


def publisher_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per first-listed publisher: games owned, owners and hours."""
    pubs = _attributes(docs, ["publishers"], publisher=first_publisher(F.col("data.publishers")))
    rows = _owned(snapshots).join(pubs, "appid", "left")
    return _per_group(rows, "publisher")


def memory_requirement_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Hours and owners grouped by the minimum memory a game requires."""
    mem = (hardware_requirements(docs, "item").filter(F.col("level") == "minimum")
           .select(F.col("steam_appid").alias("appid"), size_gb("Memory").alias("memory_gb")))
    rows = _owned(snapshots).join(mem, "appid", "left")
    return _per_group(rows, "memory_gb")


def _tag_labels(docs: DataFrame, field: str, name: str) -> DataFrame:
    """(appid, label): distinct trimmed descriptions of a tag list of each current document."""
    cur = current_documents(docs, [field])
    labels = F.array_distinct(F.filter(F.transform(F.col("data." + field),
                                                   lambda t: F.trim(t["description"])),
                                       lambda x: x.isNotNull()))
    return cur.select(F.col("steam_appid").alias("appid"), F.explode(labels).alias(name))


def _genre_labels(docs: DataFrame) -> DataFrame:
    return _tag_labels(docs, "genres", "genre")


def genre_hours_total(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per genre label: owned games, owners and hours, each game once per label."""
    rows = _owned(snapshots).join(_genre_labels(docs), "appid")
    return _per_group(rows, "genre")


def category_hours_total(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per category label (features such as co-op or controller support): owned games,
    owners and hours over all current libraries, each game once per label."""
    rows = _owned(snapshots).join(_tag_labels(docs, "categories", "category"), "appid")
    return _per_group(rows, "category")


def language_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per supported language: owned games offering it, their owners and hours."""
    from ludoteca.functions.catalog import language_items
    cur = current_documents(docs, ["supported_languages"])
    langs = cur.select(F.col("steam_appid").alias("appid"), F.explode(F.array_distinct(
        F.transform(language_items(F.col("data.supported_languages")),
                    lambda i: i["language"]))).alias("language"))
    rows = _owned(snapshots).join(langs, "appid")
    return _per_group(rows, "language")


def approx_hours_quantiles_by_genre(snapshots: DataFrame, docs: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-account hours per genre; n is exact.

    `percentile_approx` keeps a bounded sketch per group (rank error 1/accuracy).
    """
    rows = (_owned(snapshots).filter(F.col("playtime_forever") > 0)
            .join(_genre_labels(docs), "appid")
            .withColumn("hours", F.col("playtime_forever") / 60.0))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("genre").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def free_vs_paid_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per account and class (free, paid, unknown): games and hours in its current library."""
    flags = _attributes(docs, ["is_free"], is_free=F.col("data.is_free"))
    rows = _owned(snapshots).join(flags, "appid", "left")
    cls = (F.when(F.col("is_free"), F.lit("free"))
           .when(~F.col("is_free"), F.lit("paid")).otherwise(F.lit("unknown")))
    return (rows.withColumn("class", cls).groupBy("account_id", "class")
            .agg(F.count("*").alias("games"),
                 F.sum(F.coalesce("playtime_forever", F.lit(0))).alias("_m"))
            .withColumn("hours", hours_from_minutes("_m")).drop("_m"))


def owned_currencies(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct price currencies of current documents of games held in any capture."""
    cur = current_documents(docs, ["price_overview"])
    owned = snapshots.filter(F.col("appid").isNotNull()).select(
        F.col("appid").alias("steam_appid")).distinct()
    return (cur.join(owned, "steam_appid", "left_semi")
            .select(F.col("data.price_overview.currency").alias("currency"))
            .filter(F.col("currency").isNotNull()).distinct())


def brl_prices(docs: DataFrame, quotes: DataFrame, day=DEFAULT_RATE_DAY) -> DataFrame:
    """Per current game: is_free, and its listed price in BRL as an exact decimal."""
    cur = current_documents(docs, ["is_free", "price_overview"])
    p = F.col("data.price_overview")
    rates = rates_on(quotes, day)
    j = cur.select(F.col("steam_appid").alias("appid"), F.col("data.is_free").alias("is_free"),
                   p["currency"].alias("currency"), p["final"].alias("final")) \
        .join(rates, "currency", "left")
    rate = F.coalesce(F.col("rate"), F.lit(FALLBACK_RATE)).cast("decimal(18,10)")
    price = F.col("final").cast("decimal(15,0)") * rate * F.lit(Decimal("0.01"))
    return j.select("appid", "is_free", F.when(F.col("final").isNotNull(), price)
                    .alias("price_brl"))


def library_value(snapshots: DataFrame, docs: DataFrame, quotes: DataFrame,
                  day=DEFAULT_RATE_DAY) -> DataFrame:
    """Per account: games, priced and free games, and the library's value in BRL.

    Holdings are distinct (account, game) pairs and prices have one row per game, so the
    per-account counts are plain counts.
    """
    rows = _owned(snapshots).select("account_id", "appid").distinct() \
        .join(brl_prices(docs, quotes, day), "appid", "left")
    return (rows.groupBy("account_id")
            .agg(F.count("*").alias("games"),
                 F.count_if(F.col("price_brl").isNotNull()).alias("priced_games"),
                 F.count_if(F.col("is_free")).alias("free_games"),
                 F.sum("price_brl").alias("_v"))
            .withColumn("value_brl",
                        F.coalesce(F.round("_v", 2).cast("double"), F.lit(0.0))).drop("_v"))


def price_per_hour(snapshots: DataFrame, docs: DataFrame, quotes: DataFrame,
                   day=DEFAULT_RATE_DAY) -> DataFrame:
    """Per priced game: BRL price over the average hours of the accounts that played it."""
    played = (_owned(snapshots).filter(F.col("playtime_forever") > 0)
              .groupBy("appid")
              .agg(F.countDistinct("account_id").alias("players"),
                   F.sum("playtime_forever").alias("_m")))
    prices = brl_prices(docs, quotes, day).filter(F.col("price_brl").isNotNull())
    j = played.join(prices, "appid")
    minutes, players = F.col("_m").cast("decimal(15,0)"), F.col("players").cast("decimal(10,0)")
    # Price over average hours is price * 60 * players / minutes, in units of 10**-10 BRL.
    units = (F.col("price_brl") * 10**10).cast("decimal(20,0)")
    return j.select("appid", F.round("price_brl", 2).cast("double").alias("price_brl"),
                    "players", half_up_ratio(minutes, players * 60).alias("avg_hours"),
                    half_up_ratio((units * (players * 60).cast("decimal(12,0)")).cast("decimal(34,0)"),
                                  (minutes * 10**10).cast("decimal(25,0)")).alias("brl_per_hour"))


def monthly_genre_hours(snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """Per UTC month and genre label: hours gained, players and games, from positive changes.

    Gains are the positive minute changes between consecutive captures, each counted in
    the month of the capture that saw it, under every label of the game's current document.
    """
    from ludoteca.plans.usage import playtime_deltas
    gains = (playtime_deltas(snapshots).filter(F.col("minutes_delta") > 0)
             .select("account_id", "appid", "minutes_delta",
                     F.trunc(utc_date("captured_at"), "month").alias("month")))
    rows = gains.join(_genre_labels(docs), "appid")
    return (rows.groupBy("month", "genre")
            .agg(F.sum("minutes_delta").alias("_m"),
                 F.countDistinct("account_id").alias("players"),
                 F.countDistinct("appid").alias("games"))
            .select("month", "genre", hours_from_minutes("_m").alias("hours_gained"),
                    "players", "games"))


def acquisition_spend(snapshots: DataFrame, docs: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each newly acquired game cost: the price in force when it was first seen, at that day's rate.

    minutes are those of the account's latest capture holding the game.
    """
    prices = catalog_history_scd2(docs).select(
        F.col("steam_appid").alias("_game"), "valid_from", "valid_to", "is_free", "currency",
        F.col("final").alias("price_minor"), "discount_percent")
    in_force = ((F.col("appid") == F.col("_game")) & (F.col("first_seen") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("first_seen") < F.col("valid_to"))))
    rates = day_replies(quotes).select("currency", F.col("day").alias("_day"), "rate")
    bought = (acquired_games(snapshots).join(prices, in_force, "left")
              .withColumn("_day", utc_date("first_seen")).join(rates, ["currency", "_day"], "left"))
    price = F.when(F.col("currency").isNotNull(), minor_to_major("price_minor"))
    return bought.select(
        "account_id", "appid", "first_seen", "currency", "price_minor", "discount_percent",
        convert_currency(price, F.coalesce("rate", F.lit(FALLBACK_RATE)), "is_free").alias("price_brl"), "minutes")


def genre_worth_buying(snapshots: DataFrame, docs: DataFrame, quotes: DataFrame,
                       day=DEFAULT_RATE_DAY) -> DataFrame:
    """Per genre label: paid copies in all libraries, those unplayed, their cost and the cost per hour.

    Copies are summed per game before prices and labels are joined, so those joins are as small
    as the catalog.
    """
    copies = (_owned(snapshots).groupBy("account_id", "appid").agg(F.max("playtime_forever").alias("_m"))
              .groupBy("appid").agg(F.count("*").alias("copies"), F.sum("_m").alias("_m"),
                                    F.count_if(F.coalesce("_m", F.lit(0)) == 0).alias("unplayed")))
    paid = brl_prices(docs, quotes, day).filter((F.col("price_brl") > 0) & ~F.coalesce("is_free", F.lit(False)))
    cost = F.sum(F.col("price_brl") * F.col("copies").cast("decimal(10,0)")).cast("double")
    hours = F.coalesce(F.sum("_m"), F.lit(0)) / 60
    return (copies.join(paid, "appid").join(_genre_labels(docs), "appid").groupBy("genre")
            .agg(F.sum("copies").alias("copies"), F.sum("unplayed").alias("unplayed"),
                 cost.alias("cost_brl"), hours.alias("hours"))
            .withColumn("brl_per_hour", F.col("cost_brl") / F.nullif("hours", F.lit(0.0))))
