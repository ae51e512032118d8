WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
ids AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name IN ('us_watchlist', 'non_invasive') AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
    UNION
    SELECT r.taxon.id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
ph AS (
    SELECT id, CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day,
        replace(photos[pos].url, 'square', 'large') AS url
    FROM latest, range(1, coalesce(len(photos), 0) + 1) AS g(pos)
    WHERE taxon.id IN (SELECT taxon_id FROM ids) AND photos[pos].url IS NOT NULL
)
SELECT posted_day, count(DISTINCT url) AS n_photos, count(DISTINCT id) AS n_obs
FROM ph
WHERE url IN (SELECT url FROM photo_files WHERE http_status = 200 AND content IS NOT NULL)
  AND url NOT IN (SELECT url FROM photo_scores WHERE len(logits) > 0)
GROUP BY posted_day
