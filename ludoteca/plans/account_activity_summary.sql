WITH g AS (SELECT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, max(playtime_forever) AS playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL AND playtime_forever IS NOT NULL GROUP BY ALL),
c AS (SELECT account_id, appid, captured_at, playtime_forever AS minutes,
        lag(captured_at) OVER w AS prev_captured_at, lag(playtime_forever) OVER w AS prev_minutes
      FROM g WHERE playtime_forever IS NOT NULL
      WINDOW w AS (PARTITION BY account_id, appid ORDER BY captured_at)),
deltas AS (SELECT account_id, appid, captured_at, prev_captured_at, prev_minutes, minutes,
        minutes - prev_minutes AS minutes_delta FROM c
        WHERE prev_captured_at IS NOT NULL AND minutes <> prev_minutes),
s AS (SELECT account_id, appid, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
a AS (SELECT account_id, count(DISTINCT captured_at) AS captures, min(captured_at) AS first_capture, max(captured_at) AS last_capture FROM s GROUP BY account_id),
n AS (SELECT s.account_id, count(DISTINCT appid) AS games_now FROM s JOIN a ON a.account_id = s.account_id AND s.captured_at = a.last_capture GROUP BY s.account_id),
p AS (SELECT account_id, sum(minutes_delta) AS m, count(DISTINCT CAST(captured_at AS DATE)) AS active_days FROM deltas WHERE minutes_delta > 0 GROUP BY account_id)
SELECT a.account_id, a.captures, a.first_capture, a.last_capture, coalesce(n.games_now, 0) AS games_now,
  coalesce(round((p.m) / 60.0, 2), 0.0) AS hours_gained, coalesce(p.active_days, 0) AS active_days
FROM a LEFT JOIN n USING (account_id) LEFT JOIN p USING (account_id)
