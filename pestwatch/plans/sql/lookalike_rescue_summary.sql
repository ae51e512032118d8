WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
pts AS (
    SELECT *,
        coalesce(created_at, created_at_details.date) AS posted_at,
        CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat
    FROM latest
),
alike_ids AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name = 'non_invasive' AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
sel AS (
    SELECT * FROM pts WHERE taxon.id IN (SELECT taxon_id FROM alike_ids) AND lat BETWEEN 41.2833333 AND 83.1 AND lon BETWEEN -140.8833333 AND -50.75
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
             ELSE 'unscored' END AS verdict,
        CAST(coalesce(scored.n_scored, 0) AS INTEGER) AS n_scored
    FROM sel t LEFT JOIN scored ON t.id = scored.id
)
SELECT posted_day, verdict, count(DISTINCT id) AS n_obs FROM judged GROUP BY posted_day, verdict
