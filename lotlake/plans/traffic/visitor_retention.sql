-- uses: dated_requests
WITH weeks AS (
    SELECT
        ip,
        date_trunc('week', timestamp)::DATE AS week,
        min(week) OVER (PARTITION BY ip) AS cohort_week
    FROM dated_requests
), cohorts AS (
    SELECT cohort_week, count(DISTINCT ip) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT ip) AS visitors,
    cohort_size,
    visitors / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
