WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
versions AS (
    SELECT *, CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS report_date,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[1] END AS lon,
        CASE WHEN len(geojson.coordinates) >= 2 THEN geojson.coordinates[2] END AS lat, 'now' AS state
    FROM latest
    WHERE report_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
),
listed AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id <> 0
),
staff AS (
    SELECT list_name, name, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
        THEN regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') END AS BIGINT) AS taxon_id
    FROM species_roles
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(state, '') AS province,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
placed AS (
    SELECT v.*, p.province, p.country
    FROM versions v JOIN pl p ON v.lon BETWEEN p.x0 AND p.x1 AND v.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY v.id, v.state ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
),
scored AS (
    SELECT id, state, bool_or(s.logits[1] >= s.logits[2]) AS any_pest
    FROM (SELECT id, state, unnest(photos).url AS url FROM versions) u
    JOIN photo_scores s ON replace(u.url, 'square', 'large') = s.url AND len(s.logits) > 0
    GROUP BY id, state
),
judged AS (
    SELECT p.*,
        CASE WHEN list_bool_or(list_transform(coalesce(p.photos, []), lambda x: coalesce(contains(lower(x.url), 'copyright'), false))) THEN 'REMOVED-COPYRIGHT'
             WHEN s.any_pest THEN 'invasive' WHEN s.any_pest IS NOT NULL THEN 'non_invasive' END AS photo_verdict,
        lat BETWEEN 41.2833333 AND 83.1 AND lon BETWEEN -140.8833333 AND -50.75 AS in_ca,
        lat BETWEEN 25.489156 AND 49.386847 AND lon BETWEEN -128.826023 AND -50.954936 AS in_us,
        p.taxon.id IN (SELECT taxon_id FROM listed) AND NOT EXISTS (
            SELECT 1 FROM staff WHERE list_name = 'non_invasive' AND name <> '' AND contains(p.taxon.name, name)) AS is_listed,
        coalesce(p.taxon.name IN (SELECT name FROM staff WHERE list_name = 'invasive' AND name <> ''), false) AS is_target,
        CASE WHEN p.taxon.iconic_taxon_name IN ('Insecta', 'Plantae', 'Mollusca', 'Fungi', 'Chromista') THEN p.taxon.iconic_taxon_name ELSE 'Others' END AS section
    FROM placed p LEFT JOIN scored s ON p.id = s.id AND p.state = s.state
    WHERE p.country IN ('ca', 'us')
),
legs AS (
    SELECT *, 'US' AS leg, '' AS verdict FROM judged
    WHERE in_us AND taxon.id IN (SELECT taxon_id FROM staff WHERE list_name = 'us_watchlist' AND taxon_id IS NOT NULL)
    UNION ALL
    SELECT *, 'CA', CASE WHEN is_target THEN coalesce(photo_verdict, 'invasive') WHEN is_listed THEN '' ELSE 'invasive' END FROM judged
    WHERE in_ca AND (is_listed OR (photo_verdict = 'invasive' AND taxon.id IN (
        SELECT taxon_id FROM staff WHERE list_name = 'non_invasive' AND taxon_id IS NOT NULL)))
)
SELECT report_date, leg, section,
    CAST(row_number() OVER (PARTITION BY report_date, leg, section ORDER BY province, id) - 1 AS INTEGER) AS row_no,
    id, province, verdict
FROM legs
