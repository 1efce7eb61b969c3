WITH r AS (SELECT requested_appid, source_file, fetched_at, success, data, count(*) AS c FROM app_documents GROUP BY ALL)
SELECT requested_appid, CAST(sum(c) AS BIGINT) AS rows, count(DISTINCT fetched_at) AS versions, CAST(sum(c) - count(*) AS BIGINT) AS exact_copies,
  count(DISTINCT (success, data)) AS contents, count(DISTINCT CASE WHEN NOT success THEN fetched_at END) AS failures,
  coalesce(bool_or(success AND data.steam_appid IS NOT NULL AND data.steam_appid <> requested_appid), false) AS redirected
FROM r GROUP BY requested_appid
