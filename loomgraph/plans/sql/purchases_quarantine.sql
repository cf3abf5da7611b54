-- Rejected purchase lines with the first failing check.
SELECT * FROM (
  SELECT p.*,
         CASE WHEN p.customer_id IS NULL THEN 'null_customer'
              WHEN p.article_id IS NULL THEN 'null_article'
              WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = p.customer_id)
                THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = p.article_id)
                THEN 'unknown_article' END AS reason
  FROM purchases p) t
WHERE reason IS NOT NULL
