WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
)
SELECT id, comments_count, CAST(coalesce(len(comments), 0) AS INTEGER) AS n_comments FROM latest WHERE comments_count > 0
