WITH latest AS (
    SELECT *, CAST(timezone('UTC', coalesce(created_at, created_at_details.date)) AS DATE) AS posted_day FROM observations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC, page DESC, position DESC) = 1
),
requests AS (SELECT date_on, max(started_at) AS last_request_at FROM fetch_requests GROUP BY date_on)
SELECT posted_day, id, fetched_at, last_request_at
FROM latest JOIN requests ON posted_day = date_on
WHERE fetched_at < last_request_at
