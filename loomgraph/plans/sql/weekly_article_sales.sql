-- Gap-free weekly lines and revenue per catalogue article.
WITH l AS (
  SELECT article_id, CAST(date_trunc('week', t_dat) AS DATE) AS week, price FROM purchases p
  WHERE t_dat IS NOT NULL AND article_id IN (SELECT article_id FROM articles)),
w AS (SELECT article_id, week, COUNT(*) AS lines, SUM(price) AS revenue FROM l GROUP BY 1, 2),
f AS (SELECT article_id, MIN(week) AS fw FROM w GROUP BY 1),
lw AS (SELECT CAST(date_trunc('week', MAX(t_dat)) AS DATE) AS lw FROM purchases),
s AS (SELECT f.article_id, CAST(unnest(generate_series(f.fw, lw.lw, INTERVAL 7 DAY)) AS DATE) AS week
      FROM f, lw)
SELECT s.article_id, s.week, COALESCE(w.lines, 0) AS lines, COALESCE(w.revenue, 0.0) AS revenue
FROM s LEFT JOIN w USING (article_id, week)
