-- The twelve distinct articles each customer bought most recently.
WITH m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles) AND p.t_dat IS NOT NULL),
last AS (SELECT customer_id, article_id, MAX(t_dat) AS last_date FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_date DESC, article_id) AS rn
      FROM last)
SELECT customer_id, CAST(rn AS INTEGER) AS "rank", article_id, last_date FROM r WHERE rn <= 12
