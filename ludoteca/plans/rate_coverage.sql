WITH q AS (SELECT *, CAST(timezone('UTC', quoted_at) AS DATE) AS day,
   status = 200 AND regexp_full_match(bid, '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') AS good FROM rate_quotes)
SELECT currency, count(DISTINCT day) AS days, count(DISTINCT CASE WHEN good THEN day END) AS good_days,
  count(DISTINCT day) - count(DISTINCT CASE WHEN good THEN day END) AS fallback_days, count(*) - count(DISTINCT day) AS retries,
  min(day) AS first_day, max(day) AS last_day FROM q GROUP BY currency
