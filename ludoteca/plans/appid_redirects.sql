WITH RECURSIVE l AS (SELECT requested_appid AS src, sid AS dst FROM (SELECT requested_appid, data.steam_appid AS sid,
     row_number() OVER (PARTITION BY requested_appid ORDER BY fetched_at DESC, data.steam_appid DESC) AS rn FROM app_documents WHERE success) WHERE rn = 1 AND sid IS NOT NULL AND sid <> requested_appid),
w(appid, cur, hops, path, state) AS (
  SELECT src, dst, 1, [src, dst], CASE WHEN dst = src THEN 'loop' END FROM l
  UNION ALL
  SELECT w.appid, l.dst, w.hops + 1, list_append(w.path, l.dst), CASE WHEN list_contains(w.path, l.dst) THEN 'loop' END
  FROM w JOIN l ON l.src = w.cur WHERE w.state IS NULL)
SELECT appid, CASE WHEN state = 'loop' THEN NULL ELSE cur END AS terminal_appid, CAST(hops AS INTEGER) AS hops FROM w
WHERE state = 'loop' OR cur NOT IN (SELECT src FROM l)
