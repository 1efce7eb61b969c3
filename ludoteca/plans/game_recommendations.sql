WITH s AS (SELECT *, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
newest AS (SELECT account_id, max(captured_at) AS captured_at FROM s GROUP BY account_id),
cur AS (SELECT DISTINCT s.account_id, s.snapshot_file, s.captured_at, s.appid, s.playtime_forever,
        s.playtime_windows_forever, s.playtime_mac_forever, s.playtime_linux_forever,
        s.playtime_deck_forever, s.rtime_last_played, s.playtime_disconnected, s.playtime_2weeks
        FROM s JOIN newest USING (account_id, captured_at)),
o AS (SELECT DISTINCT account_id, appid FROM cur WHERE appid IS NOT NULL),
n AS (SELECT appid, count(*) AS n FROM o GROUP BY appid),
p AS (SELECT a.appid AS a, b.appid AS b, count(*) AS n
      FROM o a JOIN o b ON a.account_id = b.account_id AND a.appid <> b.appid GROUP BY ALL HAVING count(*) >= 5),
l AS (SELECT a, b, CAST(floor(p.n / sqrt(na.n * nb.n) * 1000000 + 0.5) AS BIGINT) AS likeness
      FROM p JOIN n na ON na.appid = a JOIN n nb ON nb.appid = b),
near AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY a ORDER BY likeness DESC, b) <= 50),
scores AS (SELECT o.account_id, near.b AS appid, sum(likeness) AS score FROM o JOIN near ON near.a = o.appid GROUP BY ALL)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, appid) AS rank, appid, score / 1000000 AS score
FROM scores ANTI JOIN o USING (account_id, appid)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score DESC, appid) <= 10
