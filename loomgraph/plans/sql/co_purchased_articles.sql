-- Article pairs bought by one customer on one day, with at least two such baskets.
WITH m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles) AND p.t_dat IS NOT NULL),
items AS (SELECT DISTINCT customer_id, t_dat, article_id FROM m)
SELECT a.article_id AS article_a, b.article_id AS article_b, COUNT(*) AS baskets
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.t_dat = b.t_dat
                         AND a.article_id < b.article_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
