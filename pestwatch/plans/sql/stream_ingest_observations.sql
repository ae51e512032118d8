WITH valid AS (
    SELECT * FROM observations
    WHERE NOT coalesce(list_bool_or(list_transform(comments, lambda c: c.body IS NULL)), false)
      AND NOT coalesce(list_bool_or(list_transform(photos, lambda p: p.url IS NULL)), false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
)
SELECT id, fetched_at, quality_grade, taxon.id AS taxon_id, CAST(coalesce(len(comments), 0) AS INTEGER) AS n_comments FROM valid
