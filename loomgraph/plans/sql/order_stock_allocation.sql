WITH lines AS (SELECT DISTINCT * FROM supply_lines),
stock AS (SELECT ps_partkey, ps_suppkey, sum(greatest(coalesce(ps_availqty, 0), 0)) AS stock
          FROM (SELECT DISTINCT * FROM partsupp) GROUP BY ALL),
queued AS (
  SELECT l.*, coalesce(s.stock, 0) AS stock, greatest(l_quantity, 0) AS asked,
         coalesce(sum(greatest(l_quantity, 0)) OVER (
           PARTITION BY l_partkey, l_suppkey
           ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber, l_quantity,
                    l_extendedprice NULLS FIRST, l_discount NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM lines l LEFT JOIN orders ON o_orderkey = l_orderkey
  LEFT JOIN stock s ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
       greatest(least(asked, stock - before), 0)::DOUBLE AS served,
       (asked - greatest(least(asked, stock - before), 0))::DOUBLE AS unserved
FROM queued
