WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
pts AS (
    SELECT *,
        coalesce(created_at, created_at_details.date) AS posted_at,
        CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat
    FROM latest
),
cleaned AS (
    SELECT id, CAST(pos - 1 AS INTEGER) AS pos, posted_day, regexp_replace(regexp_replace(lower(comments[pos].body), '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{24C2}-\x{1F251}]', '', 'g'), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS cleaned
    FROM pts, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
    WHERE posted_day IS NOT NULL
),
matched AS (
    SELECT id, pos, posted_day, cleaned, coalesce(regexp_extract_all(regexp_replace(cleaned, '[^\x00-\x7F\x{85}\p{Z}]', '_', 'g'), '\b(new specie|first record|first detection|first canadian|first north american|new|brand new|unknown|cfia|canadian food inspection agency)\b', 1, 'i'), []) AS terms FROM cleaned
),
per AS (
    SELECT DISTINCT id, pos, posted_day, lower(unnest(terms)) AS term FROM matched
)
SELECT posted_day, term, count(*) AS n_comments, count(DISTINCT id) AS n_obs FROM per GROUP BY posted_day, term
