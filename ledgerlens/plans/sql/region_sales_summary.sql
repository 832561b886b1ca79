-- Order lines, quantity and net revenue per customer region.
WITH o AS (SELECT o_orderkey, min(o_custkey) AS o_custkey FROM orders GROUP BY 1),
c AS (SELECT c_custkey, min(c_nationkey) AS c_nationkey FROM customer GROUP BY 1),
n AS (SELECT n_nationkey, min(n_regionkey) AS n_regionkey FROM nation GROUP BY 1),
r AS (SELECT r_regionkey, min(r_name) AS r_name FROM region GROUP BY 1)
SELECT r_name AS region, COUNT(*) AS order_lines, sum(l_quantity)::DOUBLE AS total_quantity,
       sum(l_extendedprice * (1 - l_discount))::DOUBLE AS total_net_paid
FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey LEFT JOIN c ON o_custkey = c_custkey
LEFT JOIN n ON c_nationkey = n_nationkey LEFT JOIN r ON n_regionkey = r_regionkey GROUP BY 1
