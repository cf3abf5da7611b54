-- Purchase lines whose customer is a member and whose article is in the catalogue.
SELECT * FROM purchases p
WHERE EXISTS (SELECT 1 FROM members m WHERE m.customer_id = p.customer_id)
  AND EXISTS (SELECT 1 FROM articles a WHERE a.article_id = p.article_id)
