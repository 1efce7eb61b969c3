WITH cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
vc AS (SELECT data.steam_appid AS steam_appid, count(DISTINCT fetched_at) AS versions FROM app_documents WHERE success AND data.steam_appid IS NOT NULL GROUP BY 1)
, l AS (SELECT cd.*,
  coalesce(list_filter(list_transform(cd.data.genres, lambda x: trim(x.description)), lambda y: y IS NOT NULL), []) AS g,
  coalesce(list_filter(list_transform(cd.data.categories, lambda x: trim(x.description)), lambda y: y IS NOT NULL), []) AS c FROM cd)
SELECT cd.steam_appid, requested_appid, fetched_at, cd.data.name AS name, cd.data.type AS type, cd.data.is_free AS is_free,
  TRY_CAST(trim(cd.data.required_age) AS INTEGER) AS required_age, trim(cd.data.publishers[1]) AS publisher,
  list_filter(g, lambda x, i: list_position(g, x) = i) AS genres,
  list_filter(c, lambda x, i: list_position(c, x) = i) AS categories,
  cd.data.price_overview.currency AS currency, cd.data.price_overview.final AS final_minor,
  cd.data.price_overview.discount_percent AS discount_percent, vc.versions
FROM l AS cd JOIN vc USING (steam_appid)
