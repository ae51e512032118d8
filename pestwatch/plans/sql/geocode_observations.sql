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
    FROM pts o JOIN pl p ON o.lon BETWEEN p.x0 AND p.x1 AND o.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
)
SELECT pts.id, geo.place_id,
    CASE WHEN pts.lon IS NULL OR pts.lat IS NULL THEN NULL ELSE coalesce(geo.city, '') END AS city,
    CASE WHEN pts.lon IS NULL OR pts.lat IS NULL THEN NULL ELSE coalesce(geo.province, '') END AS province,
    CASE WHEN pts.lon IS NULL OR pts.lat IS NULL THEN NULL ELSE coalesce(geo.country, '') END AS country
FROM pts LEFT JOIN geo ON pts.id = geo.id
