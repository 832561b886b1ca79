-- Exact median amount per customer over latest order states.
WITH l AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC) = 1)
SELECT customer_id, COUNT(amount) AS orders, quantile_cont(amount::DOUBLE, 0.5) AS median_amount
FROM l WHERE amount IS NOT NULL GROUP BY 1
