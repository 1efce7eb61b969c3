WITH r0 AS (SELECT *, TRY_CAST(TRY_CAST(body AS JSON) AS MAP(VARCHAR, JSON)) AS env FROM store_replies),
r1 AS (SELECT *, CASE WHEN cardinality(env) = 1 THEN env[CAST(appid AS VARCHAR)] END AS doc FROM r0),
r AS (SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN body = '' OR trim(body) = 'null' THEN 'empty'
     WHEN NOT json_valid(body) THEN 'malformed'
     WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR coalesce(json_type(doc, '$.success'), '') <> 'BOOLEAN' THEN 'shape' END AS reason FROM r1),
v AS (SELECT *, CAST(json_extract(doc, '$.success') AS BOOLEAN) AS success FROM r WHERE reason IS NULL)
SELECT r.request_id, r.appid, r.reason IS NULL AS ok, r.reason, v.success,
  CASE WHEN v.success THEN TRY_CAST(json_extract(v.doc, '$.data.steam_appid') AS BIGINT) END AS steam_appid,
  CASE WHEN v.success THEN json_extract_string(v.doc, '$.data.name') END AS name,
  CASE WHEN v.success THEN json_extract_string(v.doc, '$.data.required_age') END AS required_age,
  CASE WHEN v.success THEN json_extract_string(v.doc, '$.data.price_overview.currency') END AS price_currency,
  CASE WHEN v.success THEN TRY_CAST(json_extract(v.doc, '$.data.price_overview.final') AS BIGINT) END AS price_final
FROM r LEFT JOIN v USING (request_id)
