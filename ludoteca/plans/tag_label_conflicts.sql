WITH cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
p AS (SELECT 'genre' AS kind, steam_appid, trim(g.description) AS label, trim(g.id) AS id FROM cd, unnest(cd.data.genres) AS t(g) WHERE g.description IS NOT NULL
      UNION ALL SELECT 'category', steam_appid, trim(g.description), trim(CAST(g.id AS VARCHAR)) FROM cd, unnest(cd.data.categories) AS t(g) WHERE g.description IS NOT NULL),
pc AS (SELECT kind, label, id, count(DISTINCT steam_appid) AS games FROM p GROUP BY ALL),
ml AS (SELECT kind, label FROM pc GROUP BY ALL HAVING count(DISTINCT id) >= 2),
mi AS (SELECT kind, id FROM pc GROUP BY ALL HAVING count(DISTINCT label) >= 2)
SELECT * FROM pc WHERE (kind, label) IN (SELECT (kind, label) FROM ml) OR (kind, id) IN (SELECT (kind, id) FROM mi)
