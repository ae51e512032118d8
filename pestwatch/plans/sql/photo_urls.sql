WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
)
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, photos[pos].id AS photo_id, replace(photos[pos].url, 'square', 'large') AS url
FROM latest, range(1, coalesce(len(photos), 0) + 1) AS g(pos)
