-- Outage count, mean duration and total downtime per area and band.
WITH log AS {outage_log}
SELECT area_name, service_band, COUNT(*) AS outage_count,
       AVG(duration_minutes) AS avg_duration_minutes,
       CAST(SUM(CAST(duration_minutes AS DECIMAL(18, 4))) AS DOUBLE) AS total_downtime_minutes
FROM log GROUP BY area_name, service_band ORDER BY outage_count DESC
