WITH q AS (SELECT currency, CAST(timezone('UTC', quoted_at) AS DATE) AS day, quoted_at, quote_id, status, bid FROM rate_quotes),
dr AS (SELECT currency, day, CASE WHEN status = 200 AND regexp_full_match(bid, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(bid) AS DOUBLE) END AS rate
       FROM (SELECT *, row_number() OVER (PARTITION BY currency, day ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1), cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
cur AS (SELECT DISTINCT cd.data.price_overview.currency AS c FROM cd WHERE steam_appid IN (SELECT appid FROM library_snapshots)
        AND cd.data.price_overview.currency IS NOT NULL AND cd.data.price_overview.currency <> '-')
SELECT c AS Currency, coalesce((SELECT rate FROM dr WHERE dr.currency = cur.c AND dr.day = DATE '2026-02-28'), 1.0) AS Rate FROM cur
UNION ALL SELECT '-', 1.0
