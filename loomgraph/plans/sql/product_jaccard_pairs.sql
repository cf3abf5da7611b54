-- Jaccard index of product buyer sets for pairs with at least three common buyers.
WITH m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles)),
pr AS (SELECT DISTINCT article_id, product_code FROM articles),
b AS (SELECT DISTINCT m.customer_id, pr.product_code FROM m JOIN pr USING (article_id)),
n AS (SELECT product_code, COUNT(*) AS n FROM b GROUP BY 1),
c AS (SELECT x.product_code AS pa, y.product_code AS pb, COUNT(*) AS common
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_code < y.product_code
      GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT c.pa AS product_a, c.pb AS product_b, c.common,
       c.common::DOUBLE / (na.n + nb.n - c.common) AS jaccard
FROM c JOIN n na ON na.product_code = c.pa JOIN n nb ON nb.product_code = c.pb
