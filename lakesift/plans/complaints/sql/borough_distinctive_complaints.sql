WITH counts AS (
    SELECT borough, complaint_type, count(*) AS n, sum(count(*)) OVER (PARTITION BY borough) AS n_borough,
        sum(count(*)) OVER (PARTITION BY complaint_type) AS n_type, sum(count(*)) OVER () AS n_city
    FROM reported_requests JOIN boroughs USING (borough)
    GROUP BY borough, complaint_type
)
SELECT borough, row_number() OVER (PARTITION BY borough ORDER BY n / n_type DESC, complaint_type)::INT AS rank_no,
    complaint_type, n, n * n_city / (n_borough * n_type) AS lift
FROM counts
WHERE n * 200 >= n_borough
QUALIFY rank_no <= 5
