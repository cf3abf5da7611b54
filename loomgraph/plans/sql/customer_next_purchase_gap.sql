-- Days between consecutive purchase days per member.
WITH d AS (
  SELECT DISTINCT customer_id, t_dat FROM purchases
  WHERE t_dat IS NOT NULL AND customer_id IN (SELECT customer_id FROM members)),
g AS (SELECT customer_id, t_dat,
             t_dat - lag(t_dat) OVER (PARTITION BY customer_id ORDER BY t_dat) AS gap FROM d)
SELECT customer_id, COUNT(*) AS days, MIN(t_dat) AS first_day, MAX(t_dat) AS last_day,
       CAST(MAX(gap) AS INTEGER) AS max_gap,
       CASE WHEN COUNT(*) > 1 THEN (MAX(t_dat) - MIN(t_dat))::DOUBLE / (COUNT(*) - 1) END AS mean_gap
FROM g GROUP BY customer_id
