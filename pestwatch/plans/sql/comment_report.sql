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
screened AS (
    SELECT * FROM pts
    WHERE posted_day BETWEEN DATE '2024-04-09' AND DATE '2024-04-15' AND lower(taxon.iconic_taxon_name) = 'insecta' AND comments_count > 0 AND lat BETWEEN 41.2833333 AND 83.1 AND lon BETWEEN -140.8833333 AND -50.75
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), nullif(municipality, ''),
                 nullif(county, ''), nullif(state_district, ''), '') AS city,
        coalesce(state, '') AS province,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
geo AS (
    SELECT o.id, p.place_id, p.city, p.province, p.country
    FROM screened o JOIN pl p ON o.lon BETWEEN p.x0 AND p.x1 AND o.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
),
cleaned AS (
    SELECT s.id, CAST(pos - 1 AS INTEGER) AS pos, s.posted_day, regexp_replace(regexp_replace(lower(comments[pos].body), '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{24C2}-\x{1F251}]', '', 'g'), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS cleaned
    FROM screened s, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
),
matched AS (
    SELECT id, pos, posted_day, cleaned, coalesce(regexp_extract_all(regexp_replace(cleaned, '[^\x00-\x7F\x{85}\p{Z}]', '_', 'g'), '\b(new specie|first record|first detection|first canadian|first north american|new|brand new|unknown|cfia|canadian food inspection agency)\b', 1, 'i'), []) AS terms FROM cleaned
),
hits AS (
    SELECT DISTINCT m.id, m.pos AS comment_pos, lower(unnest(m.terms)) AS term, m.cleaned AS flagged_comment, m.posted_day
    FROM matched m JOIN geo ON m.id = geo.id WHERE geo.country = 'ca'
)
SELECT id, comment_pos, term, flagged_comment, posted_day FROM hits
