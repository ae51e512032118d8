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
)
SELECT id, lon, lat,
    CASE coalesce(len(geojson.coordinates), 0) WHEN 0 THEN 'none' WHEN 1 THEN 'short' WHEN 2 THEN 'point' ELSE 'point_alt' END AS shape,
    CASE WHEN lon IS NULL THEN NULL ELSE coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) END AS in_range
FROM pts
