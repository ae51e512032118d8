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
SELECT CAST(row_number() OVER (ORDER BY posted_day, posted_at DESC, id) - 1 AS INTEGER) AS row_no, id, posted_day, posted_at
FROM pts WHERE lower(taxon.iconic_taxon_name) = 'insecta' AND posted_day BETWEEN DATE '2024-04-09' AND DATE '2024-04-15'
