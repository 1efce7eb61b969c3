"""Catalog documents (the `app_documents` table): current state, history and cleaning.

A document version is one fetched reply for a requested id. The current document
of a game is its success-true version with the greatest (fetched_at,
requested_appid), keyed by the id the store returned (data.steam_appid).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.functions.catalog import (HARDWARE_LABELS, field_from_items, first_publisher,
                                        int_or_null, labeled_field, language_items,
                                        parse_languages, size_gb)
from ludoteca.functions.html import html_parts
from ludoteca.functions.money import NO_CURRENCY, minor_to_major, parse_money
from ludoteca.operators.relational import latest_per_key


def good_versions(docs: DataFrame) -> DataFrame:
    """Success-true versions with a returned id, keyed by `steam_appid`."""
    return (docs.filter(F.col("success") & F.col("data.steam_appid").isNotNull())
            .withColumn("steam_appid", F.col("data.steam_appid")))


def current_documents(docs: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per steam_appid: its latest success-true version.

    Only the `data` fields named in `fields` are carried, so the scan reads just those
    nested columns. Columns: steam_appid, requested_appid, fetched_at, data.
    """
    g = good_versions(docs)
    if fields is not None:
        g = g.withColumn("data", F.struct(*[F.col("data." + f).alias(f) for f in fields]))
    return latest_per_key(g.select("steam_appid", "requested_appid", "fetched_at", "data"),
                          ["steam_appid"], ["fetched_at", "requested_appid"])


def version_counts(docs: DataFrame) -> DataFrame:
    """Per steam_appid: number of distinct fetched_at among its success-true versions."""
    return (good_versions(docs).groupBy("steam_appid")
            .agg(F.countDistinct("fetched_at").alias("versions")))


def document_versions(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One version per (steam_appid, distinct fetched_at); the greater requested_appid wins."""
    g = good_versions(docs).withColumn(
        "data", F.struct(*[F.col("data." + f).alias(f) for f in fields]))
    return latest_per_key(g.select("steam_appid", "fetched_at", "requested_appid", "data"),
                          ["steam_appid", "fetched_at"], ["requested_appid"])


def current_catalog(docs: DataFrame) -> DataFrame:
    """One flat row per game from its latest successful document, without tag fan-out."""
    fields = ["name", "type", "is_free", "required_age", "publishers", "genres", "categories",
              "price_overview"]
    cur = current_documents(docs, fields)
    d = F.col("data")

    def labels(col: Column) -> Column:
        names = F.transform(F.coalesce(col, F.array()), lambda t: F.trim(t["description"]))
        return F.array_distinct(F.filter(names, lambda x: x.isNotNull()))

    out = cur.join(version_counts(docs), "steam_appid", "left")
    return out.select(
        "steam_appid", "requested_appid", "fetched_at", d["name"].alias("name"),
        d["type"].alias("type"), d["is_free"].alias("is_free"),
        int_or_null(d["required_age"]).alias("required_age"),
        first_publisher(d["publishers"]).alias("publisher"),
        labels(d["genres"]).alias("genres"), labels(d["categories"]).alias("categories"),
        d["price_overview"]["currency"].alias("currency"),
        d["price_overview"]["final"].alias("final_minor"),
        d["price_overview"]["discount_percent"].alias("discount_percent"),
        "versions")


def _requirement_texts(cur: DataFrame) -> DataFrame:
    pc = F.col("data.pc_requirements")
    return cur.select("steam_appid", "data",
                      html_parts(pc["minimum"]).alias("_min"),
                      html_parts(pc["recommended"]).alias("_rec"))


def comma_fields(pc: Column, min_text: Column, rec_text: Column) -> list[Column]:
    """Hardware fields in 'comma' mode over minimum and recommended text joined by ', '."""
    text = F.concat(F.coalesce(min_text, F.lit("")),
                    F.when(rec_text.isNotNull(), F.concat(F.lit(", "), rec_text))
                    .otherwise(F.lit("")))
    return [F.when(pc.isNotNull(), labeled_field(text, label)).alias(label)
            for label in HARDWARE_LABELS]


def games_for_pc(docs: DataFrame, memory_gb: float = 8, storage_gb: float = 50) -> DataFrame:
    """Which current games run on a PC with this memory and free space, by their stated needs.

    fit is 'no' when a known minimum need exceeds what the PC has, 'well' when both recommended
    needs are known and met, 'runs' when both minimum needs are known, else 'unknown'.
    Processor and graphics are not judged.
    """
    needs = _requirement_texts(current_documents(docs, ["name", "pc_requirements"])).select(
        "steam_appid", F.col("data.name").alias("name"),
        *[size_gb(field_from_items(F.col(f"_{level}.items"), label)).alias(f"{level}_{label.lower()}_gb")
          for level in ("min", "rec") for label in ("Memory", "Storage")])

    def met(level: str) -> Column:
        return (F.col(f"{level}_memory_gb") <= memory_gb) & (F.col(f"{level}_storage_gb") <= storage_gb)

    known = F.col("min_memory_gb").isNotNull() & F.col("min_storage_gb").isNotNull()
    # A comparison with an unknown need is NULL, and `when` passes over it.
    fit = F.when(~met("min"), "no").when(met("rec"), "well").when(known, "runs").otherwise("unknown")
    return needs.withColumn("fit", fit)


def hardware_requirements(docs: DataFrame, stop: str = "item") -> DataFrame:
    """OS, processor, memory, graphics and storage text of each current document.

    stop='item' reads each requirement list item's `Label: value`, one row per level
    present ('minimum', 'recommended'); stop='comma' reads the text after each label up
    to the next comma over both levels at once (level 'both').
    """
    cur = current_documents(docs, ["pc_requirements"])
    t = _requirement_texts(cur)
    pc = F.col("data.pc_requirements")
    if stop == "comma":
        return t.select("steam_appid", F.lit("both").alias("level"),
                        *comma_fields(pc, F.col("_min.text"), F.col("_rec.text")))
    if stop != "item":
        raise ValueError("stop must be 'item' or 'comma'")
    levels = F.array(
        F.struct(F.lit("minimum").alias("level"), pc["minimum"].isNotNull().alias("present"),
                 F.col("_min.items").alias("items")),
        F.struct(F.lit("recommended").alias("level"),
                 pc["recommended"].isNotNull().alias("present"),
                 F.col("_rec.items").alias("items")))
    e = t.select("steam_appid", F.explode(levels).alias("l")).filter(F.col("l.present"))
    return e.select("steam_appid", F.col("l.level").alias("level"),
                    *[field_from_items(F.col("l.items"), label).alias(label)
                      for label in HARDWARE_LABELS])


# Failed versions are counted in this many hashed groups, so none holds them all.
FAILURE_BUCKETS = 1024

SILVER_DETAILS_COLUMNS = ("steam_appid", "name", "type", "header_image", "is_free", "publishers",
                          "required_age", "website", "short_description", "OS", "Processor",
                          "Memory", "Graphics", "Storage", "id_genres", "description_genres",
                          "id_categories", "description_categories", "languages", "Currency",
                          "Price")


def silver_details(docs: DataFrame) -> DataFrame:
    """Typed catalog rows: one per genre x category pair of each game's current document.

    Empty or NULL tag lists act as one NULL entry. Each success-false version adds one
    all-NULL row. The documents are scanned once: a single aggregate keyed by the
    returned id picks each current document, and counts failed versions in hashed
    groups that then expand to that many all-NULL rows.
    """
    fields = ["name", "type", "header_image", "is_free", "publishers", "required_age",
              "website", "short_description", "genres", "categories", "supported_languages",
              "pc_requirements", "price_overview"]
    sid = F.col("data.steam_appid")
    failure_bucket = F.pmod(F.xxhash64("source_file", "fetched_at", "requested_appid"),
                            F.lit(FAILURE_BUCKETS))
    key = (F.when(F.col("success") & sid.isNotNull(), F.struct(F.lit(True).alias("doc"),
                                                               sid.alias("id")))
           .when(~F.col("success"), F.struct(F.lit(False).alias("doc"), failure_bucket.alias("id"))))
    payload = F.struct(*[F.col("data." + f).alias(f) for f in fields])
    agg = (docs.select(key.alias("_key"), "success", "fetched_at", "requested_appid",
                       payload.alias("data"))
           .filter(F.col("_key").isNotNull())
           .groupBy("_key")
           .agg(F.max_by("data", F.struct("fetched_at", "requested_appid")).alias("data"),
                F.count("*").alias("_n")))
    copies = F.when(F.col("_key.doc"), F.array(F.lit(True))) \
        .otherwise(F.array_repeat(F.lit(False), F.col("_n").cast("int")))
    rows = agg.select(F.when(F.col("_key.doc"), F.col("_key.id")).alias("steam_appid"), "data",
                      F.explode(copies).alias("_doc"))
    t = _requirement_texts(rows.withColumn("data", F.when(F.col("_doc"), F.col("data"))))
    d = F.col("data")
    price = d["price_overview"]

    def doc(c: Column) -> Column:
        return F.when(d.isNotNull(), c)

    base = t.select(
        F.col("steam_appid").cast("int").alias("steam_appid"),
        d["name"].alias("name"), d["type"].alias("type"),
        d["header_image"].alias("header_image"), d["is_free"].alias("is_free"),
        first_publisher(d["publishers"]).alias("publishers"),
        int_or_null(d["required_age"]).alias("required_age"),
        d["website"].alias("website"), d["short_description"].alias("short_description"),
        *comma_fields(d["pc_requirements"], F.col("_min.text"), F.col("_rec.text")),
        F.explode_outer(d["genres"]).alias("_g"),
        d["categories"].alias("_cats"),
        parse_languages(d["supported_languages"]).alias("languages"),
        doc(F.coalesce(price["currency"], F.lit(NO_CURRENCY))).alias("Currency"),
        doc(F.when(price.isNull(), F.lit(0.0)).otherwise(parse_money(price["final_formatted"])))
        .alias("Price"))
    return base.select("*", F.explode_outer("_cats").alias("_c")).select(
        *SILVER_DETAILS_COLUMNS[:14],
        int_or_null(F.col("_g.id")).alias("id_genres"),
        F.trim(F.col("_g.description")).alias("description_genres"),
        int_or_null(F.col("_c.id")).alias("id_categories"),
        F.trim(F.col("_c.description")).alias("description_categories"),
        "languages", "Currency", "Price")


def language_coverage(docs: DataFrame) -> DataFrame:
    """Per language: current games listing it, and those with full audio in it."""
    cur = current_documents(docs, ["supported_languages"])
    items = cur.select("steam_appid",
                       F.explode(language_items(F.col("data.supported_languages"))).alias("i"))
    per_game = (items.groupBy(F.col("i.language").alias("language"), "steam_appid")
                .agg(F.max("i.audio").alias("audio")))
    return (per_game.groupBy("language")
            .agg(F.count("*").alias("games"),
                 F.count(F.when(F.col("audio"), True)).alias("full_audio")))


STRINGIFIED_FIELDS = ("type", "name", "steam_appid", "required_age", "is_free",
                      "short_description", "supported_languages", "header_image", "website",
                      "developers", "publishers", "genres", "categories", "pc_requirements",
                      "mac_requirements", "release_date", "platforms", "metacritic",
                      "recommendations", "price_overview")


def stringify_details(docs: DataFrame) -> DataFrame:
    """Every field of each current document as display text: '{a, b}', '[x, y]', 'null' inside."""
    cur = current_documents(docs, list(STRINGIFIED_FIELDS))
    return cur.select(*[F.col("data." + f).cast("string").alias(f) for f in STRINGIFIED_FIELDS])


_TRACKED = ("name", "is_free", "currency", "final", "discount_percent")


def tracked_versions(docs: DataFrame) -> DataFrame:
    """The name, free flag and price in each version of a game."""
    v = document_versions(docs, ["name", "is_free", "price_overview"])
    p = F.col("data.price_overview")
    return v.select("steam_appid", "fetched_at", "requested_appid", F.col("data.name").alias("name"),
                    F.col("data.is_free").alias("is_free"), p["currency"].alias("currency"),
                    p["initial"].alias("initial"), p["final"].alias("final"),
                    p["discount_percent"].alias("discount_percent"))


def periods_from_versions(v: DataFrame) -> DataFrame:
    """Collapse ordered versions into periods of equal tracked values (NULL equals NULL)."""
    w = Window.partitionBy("steam_appid").orderBy("fetched_at")
    state = F.struct(*[F.col(c) for c in _TRACKED])
    starts = (v.withColumn("_prev", F.lag(state).over(w))
              .filter(F.col("_prev").isNull() | ~state.eqNullSafe(F.col("_prev"))))
    return (starts.withColumn("valid_to", F.lead("fetched_at").over(w))
            .select("steam_appid", F.col("fetched_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *_TRACKED))


def catalog_history_scd2(docs: DataFrame) -> DataFrame:
    """Slowly changing history of name, free flag and price: one row per unchanged period."""
    return periods_from_versions(tracked_versions(docs))


def price_history(docs: DataFrame) -> DataFrame:
    """First price state of each game and every later change, with the previous final price."""
    v = tracked_versions(docs)
    w = Window.partitionBy("steam_appid").orderBy("fetched_at")
    state = F.struct("currency", "initial", "final", "discount_percent")
    changed = (v.withColumn("_prev", F.lag(state).over(w))
               .withColumn("_n", F.row_number().over(w))
               .filter((F.col("_n") == 1) | ~state.eqNullSafe(F.col("_prev"))))
    return changed.select("steam_appid", F.col("fetched_at").alias("changed_at"), "currency",
                          "initial", "final", "discount_percent",
                          F.col("_prev.final").alias("prev_final"))


def discount_episodes(docs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive versions on discount, with the version that ended each."""
    v = tracked_versions(docs)
    w = Window.partitionBy("steam_appid").orderBy("fetched_at")
    on = F.coalesce(F.col("discount_percent") > 0, F.lit(False))
    flagged = (v.withColumn("_on", on)
               .withColumn("_next", F.lead("fetched_at").over(w))
               .withColumn("_start", F.col("_on") & ~F.coalesce(F.lag("_on").over(w), F.lit(False)))
               .withColumn("_run", F.sum(F.col("_start").cast("int")).over(w)))
    return (flagged.filter("_on").groupBy("steam_appid", "_run")
            .agg(F.min("fetched_at").alias("started"), F.max("fetched_at").alias("last_seen"),
                 F.max_by("_next", "fetched_at").alias("ended"),
                 F.max("discount_percent").alias("max_discount"),
                 F.count("*").alias("versions"))
            .drop("_run"))


def tag_label_conflicts(docs: DataFrame) -> DataFrame:
    """Labels used under several ids, and ids used with several labels, per tag kind."""
    cur = current_documents(docs, ["genres", "categories"])

    def pairs(kind: str, field: str) -> DataFrame:
        e = cur.select("steam_appid", F.explode(F.col("data." + field)).alias("t"))
        return e.select(F.lit(kind).alias("kind"), "steam_appid",
                        F.trim(F.col("t.description")).alias("label"),
                        F.trim(F.col("t.id").cast("string")).alias("id")) \
            .filter(F.col("t.description").isNotNull())

    p = (pairs("genre", "genres").unionByName(pairs("category", "categories"))
         .groupBy("kind", "label", "id").agg(F.countDistinct("steam_appid").alias("games")))
    multi_id = (p.groupBy("kind", "label").agg(F.countDistinct("id").alias("_n"))
                .filter("_n >= 2").select("kind", "label", F.lit(True).alias("_l")))
    multi_label = (p.groupBy("kind", "id").agg(F.countDistinct("label").alias("_n"))
                   .filter("_n >= 2").select("kind", "id", F.lit(True).alias("_i")))
    j = p.join(multi_id, ["kind", "label"], "left").join(multi_label, ["kind", "id"], "left")
    return j.filter(F.col("_l") | F.col("_i")).select("kind", "label", "id", "games")


def price_parse_check(docs: DataFrame) -> DataFrame:
    """Price parsed from formatted text against the price in minor units, per current game."""
    cur = current_documents(docs, ["price_overview"]).filter(
        F.col("data.price_overview").isNotNull())
    p = F.col("data.price_overview")
    parsed = parse_money(p["final_formatted"])
    minor = minor_to_major(p["final"])
    return cur.select("steam_appid", p["currency"].alias("currency"),
                      p["final_formatted"].alias("final_formatted"),
                      parsed.alias("parsed_price"), minor.alias("minor_price"),
                      F.coalesce((F.abs(parsed - minor) < 0.005), F.lit(False)).alias("agrees"))


def duplicate_document_versions(docs: DataFrame) -> DataFrame:
    """Per requested id: rows, versions, exact re-ingests, distinct contents, failures."""
    # Documents are compared by a hash of all their fields, so none is shuffled.
    content = F.md5(F.to_json("data", {"ignoreNullFields": "false"}))
    others = [c for c in docs.columns if c != "data"]
    per_row = (docs.select(*others, F.col("data.steam_appid").alias("_id"), content.alias("_content"))
               .groupBy(*others, "_id", "_content").agg(F.count("*").alias("_c")))
    sid = F.col("_id")
    return (per_row.groupBy("requested_appid")
            .agg(F.sum("_c").alias("rows"),
                 F.countDistinct("fetched_at").alias("versions"),
                 (F.sum("_c") - F.count("*")).alias("exact_copies"),
                 F.countDistinct(F.struct("success", "_content")).alias("contents"),
                 F.countDistinct(F.when(~F.col("success"), F.col("fetched_at")))
                 .alias("failures"),
                 F.coalesce(F.max(F.col("success") & sid.isNotNull()
                                  & (sid != F.col("requested_appid"))), F.lit(False))
                 .alias("redirected")))


def orphan_documents(docs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current documents of games that no capture has ever held."""
    cur = current_documents(docs, ["name"])
    owned = snapshots.filter(F.col("appid").isNotNull()).select(
        F.col("appid").alias("steam_appid")).distinct()
    o = cur.join(owned, "steam_appid", "left_anti").join(version_counts(docs), "steam_appid")
    return o.select("steam_appid", F.col("data.name").alias("name"), "fetched_at", "versions")


def missing_documents(docs: DataFrame, current_lib: DataFrame) -> DataFrame:
    """Owned games without a usable document, with owners and why ('failed', 'never_fetched')."""
    owned = (current_lib.filter(F.col("appid").isNotNull()).groupBy("appid")
             .agg(F.countDistinct("account_id").alias("owners")))
    usable = good_versions(docs).select(F.col("steam_appid").alias("appid")).distinct()
    asked = docs.select(F.col("requested_appid").alias("appid"),
                        F.lit("failed").alias("reason")).distinct()
    m = owned.join(usable, "appid", "left_anti").join(asked, "appid", "left")
    return m.select("appid", "owners",
                    F.coalesce("reason", F.lit("never_fetched")).alias("reason"))
