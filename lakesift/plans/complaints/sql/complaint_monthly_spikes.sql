WITH months AS (
    SELECT borough, complaint_type, date_trunc('month', created_day)::DATE AS month_start, count(*) AS n
    FROM dated_requests JOIN boroughs USING (borough)
    WHERE year(created_day) BETWEEN 2004 AND 2018
    GROUP BY ALL
)
SELECT *, coalesce(sum(n) OVER (
    PARTITION BY borough, complaint_type ORDER BY month_start
    RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING
), 0)::BIGINT AS n_previous
FROM months
QUALIFY year(month_start) >= 2005 AND n >= 5 AND 4 * n > n_previous
