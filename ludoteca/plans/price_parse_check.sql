WITH cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
x AS (SELECT steam_appid, cd.data.price_overview.currency AS currency, cd.data.price_overview.final_formatted AS final_formatted,
   coalesce(TRY_CAST(nullif(replace(regexp_replace(cd.data.price_overview.final_formatted, '[^0-9,.\-]', '', 'g'), ',', '.'), '') AS DOUBLE), 0.0) AS parsed_price,
   cd.data.price_overview.final / 100.0 AS minor_price FROM cd WHERE cd.data.price_overview IS NOT NULL)
SELECT *, coalesce(abs(parsed_price - minor_price) < 0.005, false) AS agrees FROM x
