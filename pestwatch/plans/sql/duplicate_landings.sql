WITH g AS (
    SELECT id, count(*) AS n_rows,
        count(DISTINCT (request_id, page, position)) AS n_versions,
        count(DISTINCT request_id) AS n_requests,
        count(DISTINCT coalesce(quality_grade, '<null>')) AS grades,
        min(coalesce(len(comments), 0)) AS cmin, max(coalesce(len(comments), 0)) AS cmax
    FROM observations GROUP BY id
)
SELECT id, n_rows, n_versions, n_requests, (grades > 1 OR cmin <> cmax) AS changed FROM g WHERE n_rows > 1
