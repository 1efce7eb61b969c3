"""Raw store replies (`store_replies`): validation, parsing, and id redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.functions.json import is_one_json_value
from ludoteca.operators.links import follow_links
from ludoteca.operators.relational import latest_per_key

# The parts of a catalog reply that the typed record keeps.
REPLY_SCHEMA = ("struct<success: boolean, data: struct<steam_appid: bigint, name: string, "
                "required_age: string, price_overview: struct<currency: string, final: bigint>>>")
ENVELOPE_SCHEMA = "map<string, string>"


def unwrap_store_replies(replies: DataFrame) -> DataFrame:
    """One typed record per reply, or a quarantine reason: status, empty, malformed, shape.

    Parsing is JVM-side: the envelope is read as a map of id to the raw value text, and
    the value as the typed reply. A JSON number in required_age keeps its decimal text.
    """
    body = F.col("body")
    envelope = F.from_json(body, ENVELOPE_SCHEMA)
    key = F.col("appid").cast("string")
    value = F.element_at(F.col("_env"), key)
    parsed = F.from_json(F.col("_value"), REPLY_SCHEMA)
    value_is_object = F.ltrim(F.col("_value")).startswith("{")
    r = (replies.withColumn("_env", F.when(F.col("status") == 200, envelope))
         .withColumn("_value", F.when(F.size("_env") == 1, value))
         .withColumn("_reply", F.when(value_is_object, parsed)))
    one_value = is_one_json_value(body)
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when((body == "") | (F.trim(body) == "null"), F.lit("empty"))
              .when(~one_value, F.lit("malformed"))
              .when(F.col("_reply.success").isNull(), F.lit("shape")))
    r = r.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    data = F.when(F.col("ok") & F.col("_reply.success"), F.col("_reply.data"))
    return r.select("request_id", "appid", "ok", "reason",
                    F.when(F.col("ok"), F.col("_reply.success")).alias("success"),
                    data["steam_appid"].alias("steam_appid"), data["name"].alias("name"),
                    data["required_age"].alias("required_age"),
                    data["price_overview"]["currency"].alias("price_currency"),
                    data["price_overview"]["final"].alias("price_final"))


def route_store_replies(replies: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse replies, write the invalid ones with their reason to the quarantine table, and
    return the valid typed records that feed the document store."""
    from ludoteca.sources.files import split_quarantine
    return split_quarantine(unwrap_store_replies(replies), "ok", quarantine_path)


def redirect_links(docs: DataFrame) -> DataFrame:
    """Per requested id, its latest success-true version's returned id, when it differs."""
    ok = docs.filter(F.col("success")).select(
        "requested_appid", "fetched_at", F.col("data.steam_appid").alias("steam_appid"))
    latest = latest_per_key(ok, ["requested_appid"], ["fetched_at", "steam_appid"])
    return latest.filter(F.col("steam_appid").isNotNull()
                         & (F.col("steam_appid") != F.col("requested_appid")))


def appid_redirects(docs: DataFrame) -> DataFrame:
    """Each redirected id with its final id and the number of hops (NULL id on a loop)."""
    links = redirect_links(docs)
    return follow_links(links, "requested_appid", "steam_appid")
