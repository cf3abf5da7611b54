-- Null, dangling and valid rows per reference between the raw retail tables.
WITH pc AS (
  SELECT p.customer_id AS k, p.customer_id IN (SELECT customer_id FROM members) AS hit FROM purchases p),
pa AS (
  SELECT p.article_id AS k, p.article_id IN (SELECT article_id FROM articles) AS hit FROM purchases p),
uc AS (
  SELECT u.customer_id AS k, u.customer_id IN (SELECT customer_id FROM members) AS hit
  FROM member_updates u)
SELECT 'purchases.customer_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE k IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND NOT hit) AS dangling_rows,
       COUNT(*) FILTER (WHERE hit) AS valid_rows,
       COUNT(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) AS dangling_keys FROM pc
UNION ALL
SELECT 'purchases.article_id', COUNT(*), COUNT(*) FILTER (WHERE k IS NULL),
       COUNT(*) FILTER (WHERE k IS NOT NULL AND NOT hit), COUNT(*) FILTER (WHERE hit),
       COUNT(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) FROM pa
UNION ALL
SELECT 'member_updates.customer_id', COUNT(*), COUNT(*) FILTER (WHERE k IS NULL),
       COUNT(*) FILTER (WHERE k IS NOT NULL AND NOT hit), COUNT(*) FILTER (WHERE hit),
       COUNT(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) FROM uc
