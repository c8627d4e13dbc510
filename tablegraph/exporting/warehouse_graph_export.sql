-- The number of records of each table of the graph of the order tables.
SELECT 'node_Region' AS folder, count(DISTINCT r_regionkey) AS n_rows FROM region
UNION ALL SELECT 'node_Nation', count(DISTINCT n_nationkey) FROM nation
UNION ALL SELECT 'node_Customer', count(DISTINCT c_custkey) FROM customer
UNION ALL SELECT 'node_Supplier', count(DISTINCT s_suppkey) FROM supplier
UNION ALL SELECT 'node_Part', count(DISTINCT p_partkey) FROM part
UNION ALL SELECT 'node_Order', count(DISTINCT o_orderkey) FROM orders
UNION ALL SELECT 'rel_Nation_IN_Region', count(n_regionkey) FROM nation WHERE n_nationkey NOT NULL
UNION ALL SELECT 'rel_Customer_IN_Nation', count(c_nationkey) FROM customer
UNION ALL SELECT 'rel_Supplier_IN_Nation', count(s_nationkey) FROM supplier
UNION ALL SELECT 'rel_Order_PLACED_BY_Customer', count(o_custkey) FROM orders
UNION ALL SELECT 'rel_Order_CONTAINS_Part', count(l_partkey) FROM lineitem
