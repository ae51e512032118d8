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
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY posted_at DESC, id DESC) AS INTEGER) AS rank, id, posted_at
    FROM pts WHERE posted_day = DATE '2024-04-15'
)
SELECT rank, id, posted_at FROM ranked WHERE rank BETWEEN 201 AND 400
