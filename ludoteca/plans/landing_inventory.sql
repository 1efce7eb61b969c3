SELECT CASE WHEN starts_with(path, 'inbound/playtime/') THEN 'playtime' WHEN starts_with(path, 'inbound/details/') THEN 'details' ELSE 'other' END AS area,
  CASE WHEN size_bytes = 0 THEN 'empty' WHEN ends_with(path, '.json') THEN 'json' ELSE 'other' END AS kind,
  count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS newest, min(modified_at) AS oldest
FROM landing_files GROUP BY ALL
