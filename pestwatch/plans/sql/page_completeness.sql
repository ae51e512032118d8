WITH landed AS (
    SELECT request_id, count(DISTINCT id) AS n_landed, count(DISTINCT page) AS n_pages FROM observations GROUP BY request_id
)
SELECT r.request_id, r.kind, r.date_on, r.total_results,
    CAST(coalesce(l.n_landed, 0) AS BIGINT) AS n_landed,
    CAST(coalesce(l.n_pages, 0) AS BIGINT) AS n_pages,
    CAST(CASE WHEN r.total_results = 0 THEN 0 ELSE ceil(r.total_results / r.per_page) END AS BIGINT) AS expected_pages,
    CASE WHEN coalesce(l.n_landed, 0) = r.total_results THEN 'complete'
         WHEN coalesce(l.n_landed, 0) < r.total_results THEN 'short' ELSE 'over' END AS status
FROM fetch_requests r LEFT JOIN landed l ON r.request_id = l.request_id
