WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
cleaned AS (
    SELECT id, CAST(pos - 1 AS INTEGER) AS pos, comments[pos].id AS comment_id, regexp_replace(regexp_replace(lower(comments[pos].body), '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{24C2}-\x{1F251}]', '', 'g'), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS cleaned
    FROM latest, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
)
SELECT id, pos, comment_id, cleaned FROM cleaned
