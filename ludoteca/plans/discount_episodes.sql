WITH v0 AS (SELECT d.data.steam_appid AS steam_appid, fetched_at, requested_appid, d.data AS data,
        row_number() OVER (PARTITION BY d.data.steam_appid, fetched_at ORDER BY requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL),
v AS (SELECT steam_appid, fetched_at, data.name AS name, data.is_free AS is_free,
        data.price_overview.currency AS currency, data.price_overview.initial AS initial,
        data.price_overview.final AS final, data.price_overview.discount_percent AS discount_percent
      FROM v0 WHERE rn = 1),
m AS (SELECT *, coalesce(discount_percent > 0, false) AS on_, lead(fetched_at) OVER w AS nxt,
   row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY steam_appid ORDER BY fetched_at)),
m2 AS (SELECT *, n - row_number() OVER (PARTITION BY steam_appid, on_ ORDER BY fetched_at) AS grp FROM m)
SELECT steam_appid, min(fetched_at) AS started, max(fetched_at) AS last_seen, (array_agg(nxt ORDER BY fetched_at DESC))[1] AS ended,
  max(discount_percent) AS max_discount, count(*) AS versions FROM m2 WHERE on_ GROUP BY steam_appid, grp
