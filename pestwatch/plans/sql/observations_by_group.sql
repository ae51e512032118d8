WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
)
SELECT id, taxon.iconic_taxon_name AS iconic_taxon_name FROM latest WHERE lower(taxon.iconic_taxon_name) IN ('insecta')
