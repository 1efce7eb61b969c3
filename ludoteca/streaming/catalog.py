"""Streaming jobs over catalog document versions and rate quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ludoteca.plans.rates import usable_rate
from ludoteca.sources.upserts import read_upserted
from ludoteca.streaming.latest import run_latest_stream

CATALOG_KEYS = ("steam_appid",)
CATALOG_ORDER = ("fetched_at", "requested_appid")
CATALOG_SCHEMA = T.StructType([
    T.StructField("steam_appid", T.LongType()), T.StructField("requested_appid", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("name", T.StringType()),
    T.StructField("is_free", T.BooleanType()), T.StructField("currency", T.StringType()),
    T.StructField("final_minor", T.LongType())])

RATE_KEYS = ("currency",)
RATE_ORDER = ("quoted_at", "quote_id")
_RATE_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()), T.StructField("quoted_at", T.TimestampType()),
    T.StructField("quote_id", T.LongType()), T.StructField("rate", T.DoubleType())])


def catalog_rows(stream: DataFrame) -> DataFrame:
    """Success-true versions with a returned id, projected to the current-catalog table."""
    d = F.col("data")
    return (stream.filter(F.col("success") & d["steam_appid"].isNotNull())
            .select(d["steam_appid"].alias("steam_appid"), "requested_appid", "fetched_at",
                    d["name"].alias("name"), d["is_free"].alias("is_free"),
                    d["price_overview"]["currency"].alias("currency"),
                    d["price_overview"]["final"].alias("final_minor")))


def start_catalog_upsert(stream: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest version per game; an older version arriving late never wins."""
    return run_latest_stream(catalog_rows(stream), table, checkpoint, CATALOG_KEYS,
                             CATALOG_ORDER, trigger=trigger)


def read_current_catalog(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, CATALOG_SCHEMA)


def rate_rows(stream: DataFrame) -> DataFrame:
    """Quotes that count: status 200 with a decimal bid, with the parsed rate."""
    return (stream.withColumn("rate", usable_rate("status", "bid"))
            .filter(F.col("rate").isNotNull())
            .select("currency", "quoted_at", "quote_id", "rate"))


def start_rate_latest(stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest successful rate per currency; failed replies never overwrite it."""
    return run_latest_stream(rate_rows(stream), table, checkpoint, RATE_KEYS, RATE_ORDER,
                             trigger=trigger)


def read_latest_rates(spark: SparkSession, table: str) -> DataFrame:
    return read_upserted(spark, table, _RATE_SCHEMA).select("currency", "quoted_at", "rate")
