WITH valid AS (
    SELECT * FROM observations
    WHERE NOT coalesce(list_bool_or(list_transform(comments, lambda c: c.body IS NULL)), false)
      AND NOT coalesce(list_bool_or(list_transform(photos, lambda p: p.url IS NULL)), false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
versions AS (
    SELECT id, CAST(count(DISTINCT (request_id, page, position)) AS INTEGER) AS version_count FROM observations GROUP BY id
)
SELECT v.id, v.taxon.id AS taxon_id, coalesce(v.created_at, v.created_at_details.date) AS posted_at,
    CAST(timezone('UTC', coalesce(v.created_at, v.created_at_details.date)) AS DATE) AS posted_day,
    v.quality_grade, CAST(coalesce(len(v.photos), 0) AS INTEGER) AS n_photos,
    CAST(coalesce(len(v.comments), 0) AS INTEGER) AS n_comments, n.version_count
FROM valid v JOIN versions n ON v.id = n.id
