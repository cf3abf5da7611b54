WITH lines AS (SELECT * FROM purchases WHERE t_dat IS NOT NULL AND customer_id IN (SELECT customer_id FROM members)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(t_dat)), date_trunc('month', max(t_dat)), INTERVAL 1 MONTH))::DATE AS month
           FROM lines)
SELECT customer_id, month, (month - max(t_dat))::INT AS days_since_last,
       count(DISTINCT t_dat) FILTER (t_dat >= month - 30) AS days_30,
       count(DISTINCT t_dat) FILTER (t_dat >= month - 365) AS days_365,
       count(DISTINCT article_id) AS articles,
       coalesce(sum(price) FILTER (t_dat >= month - 365), 0) AS spend_365,
       (customer_id, month) IN (SELECT (customer_id, date_trunc('month', t_dat)::DATE) FROM lines) AS buys
FROM lines JOIN months ON t_dat < month AND ingested_at < month
GROUP BY customer_id, month
