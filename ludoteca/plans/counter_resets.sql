WITH g AS (SELECT account_id, appid, snapshot_file, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at, max(playtime_forever) AS playtime_forever
        FROM library_snapshots WHERE appid IS NOT NULL AND playtime_forever IS NOT NULL GROUP BY ALL),
c AS (SELECT account_id, appid, captured_at, playtime_forever AS minutes,
        lag(captured_at) OVER w AS prev_captured_at, lag(playtime_forever) OVER w AS prev_minutes
      FROM g WHERE playtime_forever IS NOT NULL
      WINDOW w AS (PARTITION BY account_id, appid ORDER BY captured_at)) SELECT account_id, appid, captured_at, prev_captured_at, prev_minutes, minutes FROM c WHERE prev_captured_at IS NOT NULL AND minutes < prev_minutes
