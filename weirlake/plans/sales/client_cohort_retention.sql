WITH visits AS (
    SELECT client_id, date_trunc('week', timestamp)::DATE AS week, min(week) OVER (PARTITION BY client_id) AS cohort_week
    FROM sale_history
    WHERE event_type = 'CREATE' AND client_id IS NOT NULL AND timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT client_id) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT client_id) AS active_clients,
       cohort_size, active_clients / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
