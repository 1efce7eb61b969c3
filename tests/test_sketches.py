"""Approximate reports against exact answers, within their stated error."""

import math
import os

import pytest

from ludoteca import jobs
from tests.compare import duckdb_rows

CAP = ("strptime(regexp_extract(snapshot_file, '(\\d{4}-\\d{2}-\\d{2}_\\d{2}-\\d{2}-\\d{2})', 1),"
       " '%Y-%m-%d_%H-%M-%S')")
CURRENT = f"""s AS (SELECT *, {CAP} AS captured_at FROM library_snapshots),
n AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY ALL),
cur AS (SELECT DISTINCT s.* EXCLUDE (landed_at) FROM s JOIN n USING (account_id, captured_at))"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_owners_per_game_within_5_percent(spark, root):
    exact = dict(duckdb_rows("SELECT appid, count(DISTINCT account_id) FROM library_snapshots "
                             "WHERE appid IS NOT NULL GROUP BY 1", root)[1])
    est = {r.appid: r.est_owners for r in jobs.approx_owners_per_game(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_daily_players_within_5_percent(spark, root):
    deltas = jobs.playtime_deltas(spark, root).filter("minutes_delta > 0").collect()
    per_day = {}
    for r in deltas:
        per_day.setdefault(r.captured_at.date(), set()).add(r.account_id)
    exact = {day: len(accounts) for day, accounts in per_day.items()}
    est = {r.day: r.est_players for r in jobs.approx_daily_players(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_top_owned_games_conditions(spark, root):
    owners = dict(duckdb_rows(f"WITH {CURRENT} SELECT appid, count(DISTINCT account_id) "
                              "FROM cur WHERE appid IS NOT NULL GROUP BY 1", root)[1])
    accounts = duckdb_rows(f"WITH {CURRENT} SELECT count(DISTINCT account_id) FROM cur",
                           root)[1][0][0]
    ranked = sorted(owners.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    got = {r.appid: r.est_owners for r in jobs.approx_top_owned_games(spark, root).collect()}
    slack = 0.01 * accounts
    assert len(got) <= 20
    assert all(owners[a] >= c20 - slack and abs(e - owners[a]) <= slack for a, e in got.items())
    assert all(a in got for a, o in owners.items() if o > c20 + slack)


def test_hours_quantiles_rank_error(spark, root):
    values = {}
    sql = f"""WITH {CURRENT},
    cd AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY d.data.steam_appid
           ORDER BY fetched_at DESC, requested_appid DESC) AS rn FROM app_documents d
           WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
    lab AS (SELECT DISTINCT cd.data.steam_appid AS appid, trim(g.description) AS genre
            FROM cd, unnest(cd.data.genres) AS t(g) WHERE g.description IS NOT NULL)
    SELECT genre, playtime_forever / 60.0 FROM cur JOIN lab USING (appid)
    WHERE playtime_forever > 0"""
    for genre, hours in duckdb_rows(sql, root)[1]:
        values.setdefault(genre, []).append(hours)
    got = jobs.approx_hours_quantiles_by_genre(spark, root).collect()
    assert {r.genre for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.genre])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
