WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
cleaned AS (
    SELECT id, CAST(pos - 1 AS INTEGER) AS pos, comments[pos].id AS comment_id, regexp_replace(regexp_replace(lower(comments[pos].body), '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\x{24C2}-\x{1F251}]', '', 'g'), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS cleaned
    FROM latest, range(1, coalesce(len(comments), 0) + 1) AS g(pos)
),
matched AS (
    SELECT id, pos, comment_id, cleaned, coalesce(regexp_extract_all(regexp_replace(cleaned, '[^\x00-\x7F\x{85}\p{Z}]', '_', 'g'), '\b(new specie|first record|first detection|first canadian|first north american|new|brand new|unknown|cfia|canadian food inspection agency)\b', 1, 'i'), []) AS terms FROM cleaned
)
SELECT l.id,
    coalesce(list(m.cleaned ORDER BY m.pos) FILTER (WHERE len(m.terms) > 0), []) AS flagged_comments,
    coalesce(list_sort(list_distinct(flatten(list(list_transform(m.terms, lambda t: lower(t))) FILTER (WHERE len(m.terms) > 0)))), []) AS flagged_terms
FROM latest l LEFT JOIN matched m ON l.id = m.id
GROUP BY l.id
