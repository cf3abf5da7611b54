-- Connected components of the customer-article purchase graph, labelled by the
-- smallest article id: articles reachable from each other through shared buyers.
WITH RECURSIVE
e AS (
  SELECT DISTINCT customer_id AS c, article_id AS a FROM purchases p
  WHERE p.customer_id IN (SELECT customer_id FROM members)
    AND p.article_id IN (SELECT article_id FROM articles)),
step AS (SELECT DISTINCT e1.a AS a, e2.a AS b FROM e e1 JOIN e e2 ON e1.c = e2.c),
walk(a, root) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT s.b, w.root FROM walk w JOIN step s ON s.a = w.a),
art AS (SELECT a, MIN(root) AS component FROM walk GROUP BY a)
SELECT 'article' AS node_kind, CAST(a AS VARCHAR) AS node_key, component FROM art
UNION ALL
SELECT 'customer', e.c, MIN(art.component) FROM e JOIN art ON e.a = art.a GROUP BY e.c
