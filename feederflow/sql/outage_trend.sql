-- Outages per area and UTC day of their start.
WITH log AS {outage_log}
SELECT area_name, CAST(CAST(outage_start AS DATE) AS TIMESTAMP) AS period_start, COUNT(*) AS outage_count,
       AVG(duration_minutes) AS avg_duration_minutes,
       CAST(SUM(CAST(duration_minutes AS DECIMAL(18, 4))) AS DOUBLE) AS total_downtime_minutes
FROM log GROUP BY area_name, CAST(outage_start AS DATE)
