WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
)
SELECT id, quality_grade,
    CASE WHEN taxon IS NULL THEN '' ELSE taxon.preferred_common_name END AS name,
    CASE WHEN taxon IS NULL THEN '' ELSE taxon.name END AS name_alt,
    uri,
    coalesce(list_filter(list_transform(photos, lambda p: replace(p.url, 'square', 'large')), lambda u: u IS NOT NULL), []) AS image_urls,
    CASE WHEN geojson IS NULL THEN CAST([] AS DOUBLE[]) ELSE geojson.coordinates END AS coordinates,
    coalesce(created_at, created_at_details.date) AS created_at,
    observed_on AS observed_at,
    "user".login AS username,
    CASE WHEN taxon IS NULL THEN '' ELSE taxon.iconic_taxon_name END AS taxon_name,
    taxon.id AS taxon_id,
    list_transform(comments, lambda c: c.body) AS comments
FROM latest
