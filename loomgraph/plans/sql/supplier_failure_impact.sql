WITH offers AS (SELECT DISTINCT ps_partkey, ps_suppkey FROM partsupp),
sole AS (SELECT ps_partkey, min(ps_suppkey) AS ps_suppkey FROM offers GROUP BY 1 HAVING count(*) = 1),
lines AS (SELECT DISTINCT * FROM supply_lines)
SELECT o.ps_suppkey AS "supplierKey", count(*) AS parts,
       (SELECT count(*) FROM sole s WHERE s.ps_suppkey = o.ps_suppkey) AS sole_parts,
       (SELECT count(DISTINCT l_orderkey) FROM lines JOIN sole s ON l_partkey = s.ps_partkey
        WHERE s.ps_suppkey = o.ps_suppkey) AS orders_at_risk,
       coalesce((SELECT sum(l_extendedprice * (1 - l_discount)) FROM lines JOIN sole s ON l_partkey = s.ps_partkey
        WHERE s.ps_suppkey = o.ps_suppkey), 0) AS revenue_at_risk
FROM offers o GROUP BY 1
