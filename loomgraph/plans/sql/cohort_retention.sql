WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', t_dat)::DATE AS month
  FROM purchases WHERE t_dat IS NOT NULL AND customer_id IN (SELECT customer_id FROM members)
), first AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS members FROM first GROUP BY 1),
grid AS (
  SELECT cohort_month, members, unnest(generate_series(cohort_month, (SELECT max(month) FROM months), INTERVAL 1 MONTH))::DATE AS month
  FROM sizes
), active AS (SELECT cohort_month, month, count(*) AS active FROM months JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, members,
       coalesce(active, 0) AS active, coalesce(active, 0) / members AS retention
FROM grid LEFT JOIN active USING (cohort_month, month)
