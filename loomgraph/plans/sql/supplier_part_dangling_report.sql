WITH nodes AS (
  SELECT 'Customer' AS label, [c_custkey] AS key FROM customer UNION SELECT 'Order', [o_orderkey] FROM orders
  UNION SELECT 'SupplierPart', [ps_partkey, ps_suppkey] FROM partsupp UNION SELECT 'Part', [p_partkey] FROM part
  UNION SELECT 'Supplier', [s_suppkey] FROM supplier UNION SELECT 'Nation', [n_nationkey] FROM nation
  UNION SELECT 'Region', [r_regionkey] FROM region
), edges AS (
  SELECT 1 AS job, [o_custkey] AS src, [o_orderkey] AS dst FROM orders WHERE o_custkey + o_orderkey IS NOT NULL
  UNION ALL SELECT 2, [l_orderkey], [l_partkey, l_suppkey] FROM supply_lines WHERE l_orderkey + l_partkey + l_suppkey IS NOT NULL
  UNION ALL SELECT 3, [ps_partkey, ps_suppkey], [ps_partkey] FROM partsupp WHERE ps_partkey + ps_suppkey IS NOT NULL
  UNION ALL SELECT 4, [ps_partkey, ps_suppkey], [ps_suppkey] FROM partsupp WHERE ps_partkey + ps_suppkey IS NOT NULL
  UNION ALL SELECT 5, [c_custkey], [c_nationkey] FROM customer WHERE c_custkey + c_nationkey IS NOT NULL
  UNION ALL SELECT 6, [s_suppkey], [s_nationkey] FROM supplier WHERE s_suppkey + s_nationkey IS NOT NULL
  UNION ALL SELECT 7, [n_nationkey], [n_regionkey] FROM nation WHERE n_nationkey + n_regionkey IS NOT NULL
), jobs(job, edge_type, src_label, dst_label) AS (
  VALUES (1, 'ORDERED', 'Customer', 'Order'), (2, 'HAS_LINE_ITEM', 'Order', 'SupplierPart'),
         (3, 'IS_PART', 'SupplierPart', 'Part'), (4, 'FROM_SUPPLIER', 'SupplierPart', 'Supplier'),
         (5, 'FROM', 'Customer', 'Nation'), (6, 'FROM', 'Supplier', 'Nation'), (7, 'LOCATED_IN', 'Nation', 'Region')
), sides AS (
  SELECT job, edge_type, src_label, 'source' AS side, src_label AS label FROM jobs
  UNION ALL SELECT job, edge_type, src_label, 'target', dst_label FROM jobs
), ends AS (
  SELECT DISTINCT job, 'source' AS side, src AS key FROM edges UNION SELECT DISTINCT job, 'target', dst FROM edges
), judged AS (
  SELECT job, side, label, key, n.key IS NULL AND job = min(job) OVER (PARTITION BY label, key) AS created
  FROM ends JOIN sides USING (job, side) LEFT JOIN nodes n USING (label, key)
)
SELECT edge_type, src_label, side, s.label, count(key) AS endpoints, count(*) FILTER (created) AS created
FROM sides s LEFT JOIN judged USING (job, side) GROUP BY ALL
