WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
ph AS (
    SELECT id, CAST(pos - 1 AS INTEGER) AS pos, replace(photos[pos].url, 'square', 'large') AS url
    FROM latest, range(1, coalesce(len(photos), 0) + 1) AS g(pos)
)
SELECT ph.id, ph.pos, ph.url,
    CASE WHEN f.url IS NULL THEN 'missing' WHEN f.http_status = 200 AND f.content IS NOT NULL THEN 'ok' ELSE 'failed' END AS status,
    CASE WHEN f.http_status = 200 AND f.content IS NOT NULL THEN CAST(octet_length(f.content) AS INTEGER) END AS n_bytes
FROM ph LEFT JOIN photo_files f ON ph.url = f.url
WHERE ph.url IS NOT NULL
