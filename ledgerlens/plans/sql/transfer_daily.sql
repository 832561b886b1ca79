-- Gigabytes per day and route over 30 days, each transfer once.
SELECT CAST(start_time AS DATE) AS transfer_date, source_cloud, source_region, target_cloud, target_region,
       SUM(bytes_transferred) / (1024.0 ^ 3) AS gb_transferred
FROM (SELECT DISTINCT * FROM transfers)
WHERE start_time >= TIMESTAMP '2025-05-01' - INTERVAL 30 DAY AND start_time < TIMESTAMP '2025-05-01'
GROUP BY ALL
