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
ca_list AS (
    SELECT DISTINCT r.taxon.id AS taxon_id
    FROM (SELECT unnest(results[1].project_observation_rules) AS r FROM project_responses WHERE project_id = 71863)
    WHERE r.taxon.id IS NOT NULL AND r.taxon.id <> 0
),
us_list AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name = 'us_watchlist' AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
),
pl AS (
    SELECT place_id,
        list_min(list_transform(boundary, lambda p: p[1])) AS x0,
        list_max(list_transform(boundary, lambda p: p[1])) AS x1,
        list_min(list_transform(boundary, lambda p: p[2])) AS y0,
        list_max(list_transform(boundary, lambda p: p[2])) AS y1,
        coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), nullif(municipality, ''),
                 nullif(county, ''), nullif(state_district, ''), '') AS city,
        coalesce(state, '') AS province,
        coalesce(lower(trim(country_code)), '') AS country
    FROM places
),
geo AS (
    SELECT o.id, p.place_id, p.city, p.province, p.country
    FROM pts o JOIN pl p ON o.lon BETWEEN p.x0 AND p.x1 AND o.lat BETWEEN p.y0 AND p.y1
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY (p.x1 - p.x0) * (p.y1 - p.y0), p.place_id) = 1
),
leg_rows AS (
    SELECT 'CA' AS leg, pts.id, posted_day FROM pts WHERE taxon.id IN (SELECT taxon_id FROM ca_list) AND lat BETWEEN 41.2833333 AND 83.1 AND lon BETWEEN -140.8833333 AND -50.75
    UNION ALL
    SELECT 'US' AS leg, pts.id, posted_day FROM pts WHERE taxon.id IN (SELECT taxon_id FROM us_list) AND lat BETWEEN 25.489156 AND 49.386847 AND lon BETWEEN -128.826023 AND -50.954936
),
counts AS (
    SELECT posted_day, leg, count(DISTINCT l.id) AS n_listed, count(DISTINCT CASE WHEN geo.id IS NULL THEN l.id END) AS n_unplaced
    FROM leg_rows l LEFT JOIN geo ON l.id = geo.id GROUP BY posted_day, leg
),
spine AS (
    SELECT CAST(d AS DATE) AS report_date, leg
    FROM range(DATE '2024-03-01', DATE '2024-06-01', INTERVAL 1 DAY) AS t(d), (VALUES ('CA'), ('US')) AS v(leg)
)
SELECT s.report_date, s.leg, CAST(coalesce(c.n_listed, 0) AS BIGINT) AS n_listed, CAST(coalesce(c.n_unplaced, 0) AS BIGINT) AS n_unplaced,
    CASE WHEN (s.leg = 'CA' AND (SELECT count(*) FROM ca_list) = 0) OR (s.leg = 'US' AND (SELECT count(*) FROM us_list) = 0) THEN 'no_watchlist'
         WHEN coalesce(c.n_listed, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM spine s LEFT JOIN counts c ON s.report_date = c.posted_day AND s.leg = c.leg
