-- The twelve best-selling articles of the final seven days.
WITH d AS (SELECT MAX(t_dat) AS mx FROM purchases),
m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles) AND p.t_dat BETWEEN (SELECT mx FROM d) - INTERVAL 6 DAY AND (SELECT mx FROM d)),
a AS (SELECT article_id, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS buyers FROM m GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY lines DESC, article_id) AS rn FROM a)
SELECT CAST(rn AS INTEGER) AS "rank", article_id, lines, buyers FROM r WHERE rn <= 12
