WITH slots AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY request_id, page, position ORDER BY id) = 1
),
judged AS (
    SELECT *,
        CASE WHEN list_bool_or(list_transform(coalesce(comments, []), lambda c: c.body IS NULL)) THEN 'null_comment_body'
             WHEN list_bool_or(list_transform(coalesce(photos, []), lambda p: p.url IS NULL)) THEN 'null_photo_url'
             WHEN coalesce(len(geojson.coordinates), 0) NOT IN (0, 2, 3) THEN 'bad_point'
             WHEN coalesce(len(geojson.coordinates), 0) >= 2
                  AND NOT coalesce(geojson.coordinates[2] BETWEEN -90 AND 90 AND geojson.coordinates[1] BETWEEN -180 AND 180, true)
                  THEN 'bad_point'
        END AS reason
    FROM slots
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_day, reason, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
