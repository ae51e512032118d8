WITH pl AS (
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
)
SELECT place_id, city, province, country FROM pl
