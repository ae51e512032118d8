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
)
SELECT CAST(coalesce(nullif(list_position(['Insecta', 'Plantae', 'Mollusca', 'Fungi', 'Chromista'], taxon.iconic_taxon_name), 0), 6) AS INTEGER) AS section_no, CASE WHEN taxon.iconic_taxon_name IN ('Insecta', 'Plantae', 'Mollusca', 'Fungi', 'Chromista') THEN taxon.iconic_taxon_name ELSE 'Others' END AS section, count(DISTINCT id) AS n_rows
FROM pts WHERE posted_day = DATE '2024-04-15' AND taxon.id IN (SELECT taxon_id FROM ca_list)
GROUP BY 1, 2
