"""Catalog-derived reports against plain-Python computations and stated laws."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ludoteca import jobs
from ludoteca.plans.catalog import STRINGIFIED_FIELDS
from tests.compare import duckdb_rows
from tests.test_catalog_text import item_fields


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def current_docs(root):
    rows = pq.read_table(os.path.join(root, "app_documents.parquet")).to_pylist()
    best = {}
    for r in rows:
        d = r["data"]
        if not r["success"] or d is None or d["steam_appid"] is None:
            continue
        k = d["steam_appid"]
        if k not in best or (r["fetched_at"], r["requested_appid"]) > \
                (best[k]["fetched_at"], best[k]["requested_appid"]):
            best[k] = r
    return best


def display(v, top=True):
    if v is None:
        return None if top else "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dict):
        return "{" + ", ".join(display(x, False) for x in v.values()) + "}"
    if isinstance(v, list):
        return "[" + ", ".join(display(x, False) for x in v) + "]"
    return str(v)


def test_stringify_matches_display_rules(spark, root):
    want = {str(k): tuple(display(r["data"][f]) for f in STRINGIFIED_FIELDS)
            for k, r in current_docs(root).items()}
    got = {r.steam_appid: tuple(r) for r in jobs.stringify_details(spark, root).collect()}
    assert got == want


def memory_gb(field):
    m = re.match(r"^\s*(\d+(?:\.\d+)?)\s*(GB|MB)", field or "", re.I)
    if not m:
        return None
    n = float(m.group(1))
    return n if m.group(2).upper() == "GB" else n / 1024


CURRENT_LIBRARY = """WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file,
  '(\\d{4}-\\d{2}-\\d{2}_\\d{2}-\\d{2}-\\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS c FROM library_snapshots),
n AS (SELECT account_id, max(c) AS c FROM s GROUP BY ALL)
SELECT DISTINCT s.* EXCLUDE (landed_at, c) FROM s JOIN n USING (account_id, c)
WHERE appid IS NOT NULL"""


def test_memory_requirement_hours_brute_force(spark, root):
    docs = current_docs(root)
    mem = {}
    for k, r in docs.items():
        pc = r["data"]["pc_requirements"]
        if pc is not None and pc["minimum"] is not None:
            mem[k] = memory_gb(item_fields(pc["minimum"])["Memory"])
    cols, rows = duckdb_rows(CURRENT_LIBRARY, root)
    games, owners, minutes = defaultdict(set), defaultdict(set), defaultdict(int)
    for row in rows:
        r = dict(zip(cols, row))
        g = mem.get(r["appid"])
        games[g].add(r["appid"])
        owners[g].add(r["account_id"])
        minutes[g] += r["playtime_forever"] or 0
    want = {g: (len(games[g]), len(owners[g]), round(minutes[g] / 60 + 1e-9, 2))
            for g in games}
    got = {r.memory_gb: (r.games, r.owners, r.hours)
           for r in jobs.memory_requirement_hours(spark, root).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][:2] == want[g][:2] and abs(got[g][2] - want[g][2]) < 1e-9


def test_bigtable_row_count_law(spark, root):
    usage = jobs.silver_playtime(spark, root)
    details = jobs.silver_details(spark, root)
    per_game = {r.steam_appid: r["count"] for r in
                details.filter("steam_appid is not null").groupBy("steam_appid").count().collect()}
    expected = sum(max(1, per_game.get(r.appid, 0)) for r in usage.select("appid").collect())
    assert jobs.gold_bigtable(spark, root).count() == expected


def parse_languages(text):
    if text is None:
        return None
    t = re.sub(r"<strong>|</strong>", "", text)
    t = re.sub(r"<br>.*$", "", t, flags=re.S).replace("*", "")
    out = []
    for item in t.split(","):
        item = item.strip(" ")
        if item not in out:
            out.append(item)
    return out


def money(text):
    kept = re.sub(r"[^0-9,.\-]", "", text or "").replace(",", ".")
    try:
        return float(kept) if kept else 0.0
    except ValueError:
        return 0.0


def as_int(text):
    try:
        return int(str(text).strip(" "))
    except (TypeError, ValueError):
        return None


def test_silver_details_columns_brute_force(spark, root):
    want = []
    for k, r in current_docs(root).items():
        d = r["data"]
        price = d["price_overview"]
        base = (k, d["name"], as_int(d["required_age"]),
                (d["publishers"] or [None])[0].strip(" ") if d["publishers"] else None,
                tuple(parse_languages(d["supported_languages"]) or ()) if
                d["supported_languages"] is not None else None,
                price["currency"] if price and price["currency"] is not None else "-",
                money(price["final_formatted"]) if price else 0.0)
        genres = d["genres"] or [None]
        cats = d["categories"] or [None]
        for g in genres:
            for c in cats:
                want.append(base + (
                    as_int(g["id"]) if g else None,
                    g["description"].strip(" ") if g and g["description"] is not None else None,
                    as_int(c["id"]) if c else None,
                    c["description"].strip(" ") if c and c["description"] is not None else None))
    got = [(r.steam_appid, r.name, r.required_age, r.publishers,
            tuple(r.languages) if r.languages is not None else None, r.Currency, r.Price,
            r.id_genres, r.description_genres, r.id_categories, r.description_categories)
           for r in jobs.silver_details(spark, root).collect() if r.steam_appid is not None]
    assert sorted(map(str, got)) == sorted(map(str, want))
