WITH
-- include: archive
weeks AS (SELECT DISTINCT contract, proposer, date_trunc('week', event_date)::DATE AS week FROM archive),
cohorts AS (
    SELECT contract, proposer, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY contract, min(week)) AS cohort_size
    FROM weeks GROUP BY contract, proposer
)
SELECT contract, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(*) AS active_accounts, cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (contract, proposer) GROUP BY 1, 2, 3, cohort_size
