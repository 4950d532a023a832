SELECT created_day, borough, count(*) AS n_requests, count(*) FILTER (first_received::DATE > created_day + 7) AS n_late
FROM (
    SELECT created_day, coalesce(borough, '') AS borough, request_key, min(received_at) AS first_received
    FROM dated_requests
    WHERE year(created_day) >= 1900
    GROUP BY ALL
)
GROUP BY ALL
