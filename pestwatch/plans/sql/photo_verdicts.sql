WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
sel AS (
    SELECT * FROM latest WHERE taxon.name IN (SELECT name FROM species_roles WHERE list_name IN ('invasive', 'non_invasive') AND name IS NOT NULL)
),
urls AS (
    SELECT DISTINCT id, replace(photos[pos].url, 'square', 'large') AS url
    FROM sel, range(1, coalesce(len(photos), 0) + 1) AS g(pos)
    WHERE photos[pos].url IS NOT NULL
),
scored AS (
    SELECT urls.id, bool_or(s.logits[1] >= s.logits[2]) AS any_inv, count(*) AS n_scored
    FROM urls JOIN photo_scores s ON urls.url = s.url AND len(s.logits) > 0
    GROUP BY urls.id
),
judged AS (
    SELECT t.*,
        CASE WHEN list_bool_or(list_transform(coalesce(t.photos, []), lambda p: coalesce(contains(lower(p.url), 'copyright'), false))) THEN 'REMOVED-COPYRIGHT'
             WHEN coalesce(scored.any_inv, false) THEN 'invasive'
             WHEN coalesce(scored.n_scored, 0) > 0 THEN 'non_invasive'
             ELSE 'invasive' END AS verdict,
        CAST(coalesce(scored.n_scored, 0) AS INTEGER) AS n_scored
    FROM sel t LEFT JOIN scored ON t.id = scored.id
)
SELECT id, verdict, n_scored FROM judged
