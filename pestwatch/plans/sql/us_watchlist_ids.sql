WITH us_list AS (
    SELECT DISTINCT CAST(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS taxon_id
    FROM species_roles
    WHERE list_name = 'us_watchlist' AND regexp_matches(regexp_replace(taxon_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
)
SELECT taxon_id FROM us_list
