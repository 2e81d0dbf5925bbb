-- Mean uptime per transformer and UTC day from the health windows.
WITH health AS {transformer_health}
SELECT transformer_id, MAX(area_name) AS area_name, CAST(CAST(window_start AS DATE) AS TIMESTAMP) AS period_start,
       AVG(uptime_pct) AS avg_uptime_pct, COUNT(*) AS window_count,
       CAST(SUM(CAST(offline_minutes AS DECIMAL(18, 1))) AS DOUBLE) AS offline_minutes
FROM health GROUP BY transformer_id, CAST(window_start AS DATE)
