-- Share of buyers per product group who bought one article on two or more days.
WITH m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles) AND p.t_dat IS NOT NULL),
g AS (SELECT DISTINCT article_id, product_group_name FROM articles),
d AS (SELECT g.product_group_name, m.customer_id, m.article_id, COUNT(DISTINCT m.t_dat) AS days
      FROM m JOIN g USING (article_id) GROUP BY 1, 2, 3),
b AS (SELECT product_group_name, customer_id, MAX(days) AS md FROM d GROUP BY 1, 2)
SELECT product_group_name, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE md >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE md >= 2))::DOUBLE / COUNT(*) AS rate
FROM b GROUP BY 1
