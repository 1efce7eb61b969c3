WITH d AS (SELECT DISTINCT snapshot_file, account_id, landed_at, strptime(regexp_extract(snapshot_file, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M-%S') AS captured_at FROM library_snapshots),
x AS (SELECT a.account_id, a.snapshot_file, a.landed_at, a.captured_at,
   (SELECT max(b.captured_at) FROM d b WHERE b.account_id = a.account_id AND b.landed_at < a.landed_at) AS newest_before FROM d a)
SELECT *, CAST(epoch(newest_before) - epoch(captured_at) AS BIGINT) AS lag_seconds FROM x WHERE newest_before > captured_at
