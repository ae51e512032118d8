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
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, comments[pos].id AS comment_id, comments[pos].body AS body,
    comments[pos].created_at AS comment_at, taxon.id AS taxon_id,
    (epoch_us(comments[pos].created_at) - epoch_us(posted_at)) / 3600000000.0 AS lag_hours
FROM pts, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
