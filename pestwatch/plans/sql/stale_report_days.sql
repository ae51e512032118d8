WITH slots AS (
    SELECT *, CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day FROM observations
    QUALIFY row_number() OVER (PARTITION BY request_id, page, position ORDER BY id) = 1
)
SELECT posted_day, count(*) AS n_late_rows, count(DISTINCT id) AS n_late_ids, max(fetched_at) AS last_fetch
FROM slots
WHERE posted_day IS NOT NULL AND timezone('UTC', fetched_at) > CAST(posted_day AS TIMESTAMP) + INTERVAL 36 HOUR
GROUP BY posted_day
