WITH existing AS (
    SELECT * FROM observations WHERE fetched_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
batch AS (
    SELECT * FROM observations WHERE fetched_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
merged AS (
    SELECT CASE WHEN b.id IS NOT NULL AND (e.id IS NULL OR b.fetched_at >= e.fetched_at) THEN b ELSE e END AS r,
        CASE WHEN e.id IS NULL THEN 'inserted' WHEN b.id IS NOT NULL AND b.fetched_at >= e.fetched_at THEN 'updated' ELSE 'existing' END AS source
    FROM existing e FULL OUTER JOIN batch b ON e.id = b.id
)
SELECT r.id AS id, r.fetched_at AS fetched_at, r.quality_grade AS quality_grade, r.comments_count AS comments_count,
    CAST(coalesce(len(r.comments), 0) AS INTEGER) AS n_comments, source
FROM merged
