WITH cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1)
SELECT steam_appid, cd.data.name AS name, fetched_at,
  (SELECT count(DISTINCT d2.fetched_at) FROM app_documents d2 WHERE d2.success AND d2.data.steam_appid = cd.steam_appid) AS versions
FROM cd WHERE steam_appid NOT IN (SELECT appid FROM library_snapshots WHERE appid IS NOT NULL)
