"""Declared schemas of landed files and bronze tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one game in a library reply / usage snapshot file, in landed order.
USAGE_FIELDS = ("appid", "playtime_forever", "playtime_windows_forever", "playtime_mac_forever",
                "playtime_linux_forever", "playtime_deck_forever", "rtime_last_played",
                "playtime_disconnected", "playtime_2weeks")

# A usage snapshot file read with every field as text (numbers keep their decimal form).
USAGE_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in USAGE_FIELDS])

# A usage snapshot element with integer fields, as the library API sends it.
USAGE_TYPED = T.StructType([T.StructField(f, T.LongType()) for f in USAGE_FIELDS])

# Landed usage rows with delivery metadata (the columns of `library_snapshots`).
LANDED_USAGE = T.StructType(
    [T.StructField("snapshot_file", T.StringType()), T.StructField("account_id", T.LongType()),
     T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(f, T.LongType()) for f in USAGE_FIELDS])

# The bronze usage table: owner and file, then the eight stored counters as text.
BRONZE_USAGE = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("snapshot_file", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in USAGE_FIELDS if f != "playtime_2weeks"])

# Library reply envelope of the profile API.
LIBRARY_REPLY = T.StructType([T.StructField("response", T.StructType([
    T.StructField("games", T.ArrayType(USAGE_TYPED))]))])

# The declared part of a catalog document's `data` object, as landed by the store API.
CATALOG_DATA = T.StructType([
    T.StructField("type", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("steam_appid", T.LongType()), T.StructField("required_age", T.StringType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("detailed_description", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("supported_languages", T.StringType()),
    T.StructField("header_image", T.StringType()), T.StructField("website", T.StringType()),
    T.StructField("developers", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]))),
    T.StructField("categories", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("description", T.StringType())]))),
    T.StructField("pc_requirements", T.StructType([
        T.StructField("minimum", T.StringType()), T.StructField("recommended", T.StringType())])),
    T.StructField("mac_requirements", T.StringType()),
    T.StructField("release_date", T.StructType([
        T.StructField("coming_soon", T.BooleanType()), T.StructField("date", T.StringType())])),
    T.StructField("platforms", T.StructType([
        T.StructField("windows", T.BooleanType()), T.StructField("mac", T.BooleanType()),
        T.StructField("linux", T.BooleanType())])),
    T.StructField("metacritic", T.StructType([
        T.StructField("score", T.LongType()), T.StructField("url", T.StringType())])),
    T.StructField("recommendations", T.StructType([T.StructField("total", T.LongType())])),
    T.StructField("price_overview", T.StructType([
        T.StructField("currency", T.StringType()), T.StructField("initial", T.LongType()),
        T.StructField("final", T.LongType()), T.StructField("discount_percent", T.LongType()),
        T.StructField("initial_formatted", T.StringType()),
        T.StructField("final_formatted", T.StringType())])),
])

# Stored raw tables, read with these declared schemas (no footer inference at read time).
APP_DOCUMENT_DATA = T.StructType(
    [f for f in CATALOG_DATA.fields if f.name != "price_overview"]
    + [T.StructField("demos", T.ArrayType(T.StructType([
        T.StructField("appid", T.LongType()), T.StructField("description", T.StringType())]))),
       CATALOG_DATA["price_overview"]])

TABLE_SCHEMAS = {
    "accounts": T.StructType([
        T.StructField("account_id", T.LongType()), T.StructField("persona_name", T.StringType()),
        T.StructField("country_code", T.StringType()), T.StructField("visibility", T.StringType()),
        T.StructField("created_at", T.TimestampType())]),
    "library_snapshots": LANDED_USAGE,
    "app_documents": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("requested_appid", T.LongType()), T.StructField("success", T.BooleanType()),
        T.StructField("data", APP_DOCUMENT_DATA)]),
    "store_replies": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("appid", T.LongType()),
        T.StructField("requested_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType())]),
    "rate_quotes": T.StructType([
        T.StructField("quote_id", T.LongType()), T.StructField("currency", T.StringType()),
        T.StructField("quoted_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("bid", T.StringType())]),
    "landing_files": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType())]),
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType())]),
}
