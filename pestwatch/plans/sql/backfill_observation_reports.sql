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
us AS (
    SELECT pts.*, geo.province, geo.country, CASE WHEN taxon.iconic_taxon_name IN ('Insecta', 'Plantae', 'Mollusca', 'Fungi', 'Chromista') THEN taxon.iconic_taxon_name ELSE 'Others' END AS section
    FROM pts JOIN geo ON pts.id = geo.id
    WHERE posted_day BETWEEN DATE '2024-03-01' AND DATE '2024-05-31' AND taxon.id IN (SELECT taxon_id FROM us_list) AND lat BETWEEN 25.489156 AND 49.386847 AND lon BETWEEN -128.826023 AND -50.954936 AND geo.country IN ('ca', 'us')
)
SELECT posted_day AS report_date, section,
    CAST(row_number() OVER (PARTITION BY posted_day, section ORDER BY province, id) - 1 AS INTEGER) AS row_no,
    id, province
FROM us
