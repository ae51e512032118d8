WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
c AS (
    SELECT id, CAST(coalesce(len(photos), 0) AS INTEGER) AS n_photos,
        CAST(len(list_filter(coalesce(photos, []), lambda p: contains(lower(p.url), 'copyright'))) AS INTEGER) AS n_flagged
    FROM latest
)
SELECT id, n_photos, n_flagged FROM c WHERE n_flagged > 0
