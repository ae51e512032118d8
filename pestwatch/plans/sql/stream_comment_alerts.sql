WITH considered AS (
    SELECT *,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat
    FROM observations
    WHERE epoch_us(fetched_at) <= epoch_us(coalesce(created_at, created_at_details.date)) + 7 * 86400000000
      AND lower(taxon.iconic_taxon_name) = 'insecta' AND comments_count > 0
),
screened AS (
    SELECT * FROM considered WHERE lat BETWEEN 41.2833333 AND 83.1 AND lon BETWEEN -140.8833333 AND -50.75
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
located AS (
    SELECT DISTINCT s.request_id, s.page, s.position, s.id, s.fetched_at, s.comments
    FROM screened s JOIN pl p ON s.lon BETWEEN p.x0 AND p.x1 AND s.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY s.request_id, s.page, s.position ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
      AND p.country = 'ca'
),
cleaned AS (
    SELECT id, fetched_at, comments[pos].id AS comment_id,
        regexp_replace(regexp_replace(lower(comments[pos].body), '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{24C2}-\x{1F251}]', '', 'g'),
            '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS cleaned
    FROM located, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
),
matched AS (
    SELECT id, fetched_at, comment_id,
        coalesce(regexp_extract_all(regexp_replace(cleaned, '[^\x00-\x7F\x{85}\p{Z}]', '_', 'g'),
            '\b(new specie|first record|first detection|first canadian|first north american|new|brand new|unknown|cfia|canadian food inspection agency)\b', 1, 'i'), []) AS terms
    FROM cleaned
)
SELECT id, comment_id, lower(term) AS term, min(fetched_at) AS first_fetch
FROM (SELECT id, comment_id, fetched_at, unnest(terms) AS term FROM matched)
GROUP BY id, comment_id, lower(term)
