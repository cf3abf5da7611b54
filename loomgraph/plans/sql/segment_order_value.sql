-- Orders and order value per market segment over the Customer, Order and
-- ORDERED tables a first load writes from the customer and orders tables.
WITH cust AS (
    SELECT CAST(c_custkey AS BIGINT) AS k, c_mktsegment AS seg FROM customer
), edge AS (
    SELECT DISTINCT CAST(o_custkey AS BIGINT) AS ck, CAST(o_orderkey AS BIGINT) AS ok FROM orders
), node AS (
    SELECT k, seg FROM cust
    UNION ALL
    SELECT DISTINCT ck, CAST(NULL AS VARCHAR) FROM edge WHERE ck NOT IN (SELECT k FROM cust)
), reached AS (
    SELECT DISTINCT node.seg, edge.ok FROM edge JOIN node ON edge.ck = node.k
)
SELECT reached.seg AS marketSegment, COUNT(*) AS orders,
       SUM(CAST(o_totalprice AS DOUBLE)) AS value
FROM reached JOIN orders ON reached.ok = CAST(orders.o_orderkey AS BIGINT)
GROUP BY reached.seg
