WITH v0 AS (SELECT d.data.steam_appid AS steam_appid, fetched_at, requested_appid, d.data AS data,
        row_number() OVER (PARTITION BY d.data.steam_appid, fetched_at ORDER BY requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL),
v AS (SELECT steam_appid, fetched_at, data.name AS name, data.is_free AS is_free,
        data.price_overview.currency AS currency, data.price_overview.initial AS initial,
        data.price_overview.final AS final, data.price_overview.discount_percent AS discount_percent
      FROM v0 WHERE rn = 1),
m AS (SELECT *, lag((currency, initial, final, discount_percent)) OVER w AS prev, lag(final) OVER w AS prev_final,
   row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY steam_appid ORDER BY fetched_at))
SELECT steam_appid, fetched_at AS changed_at, currency, initial, final, discount_percent, prev_final FROM m
WHERE n = 1 OR prev IS DISTINCT FROM (currency, initial, final, discount_percent)
