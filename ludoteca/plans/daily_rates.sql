WITH q AS (SELECT currency, CAST(timezone('UTC', quoted_at) AS DATE) AS day, quoted_at, quote_id, status, bid FROM rate_quotes),
dr AS (SELECT currency, day, CASE WHEN status = 200 AND regexp_full_match(bid, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(bid) AS DOUBLE) END AS rate
       FROM (SELECT *, row_number() OVER (PARTITION BY currency, day ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM q) WHERE rn = 1),
cal AS (SELECT c.currency, CAST(d.day AS DATE) AS day FROM (SELECT DISTINCT currency FROM rate_quotes) c,
        generate_series(DATE '2025-09-01', DATE '2026-02-28', INTERVAL 1 DAY) AS d(day))
SELECT cal.currency, cal.day, coalesce(dr.rate, 1.0) AS rate, dr.rate IS NULL AS fallback
FROM cal LEFT JOIN dr USING (currency, day)
