WITH cd AS (SELECT * FROM (SELECT d.*, d.data.steam_appid AS steam_appid,
        row_number() OVER (PARTITION BY d.data.steam_appid ORDER BY fetched_at DESC, requested_appid DESC) AS rn
        FROM app_documents d WHERE success AND d.data.steam_appid IS NOT NULL) WHERE rn = 1),
it AS (SELECT steam_appid, unnest(string_split(regexp_replace(cd.data.supported_languages, '<br>.*$', ''), ',')) AS item FROM cd WHERE cd.data.supported_languages IS NOT NULL),
l AS (SELECT steam_appid, trim(regexp_replace(item, '<strong>|</strong>|\*', '', 'g')) AS language, contains(item, '*') AS audio FROM it)
SELECT language, count(DISTINCT steam_appid) AS games, count(DISTINCT CASE WHEN audio THEN steam_appid END) AS full_audio
FROM l WHERE language <> '' GROUP BY language
