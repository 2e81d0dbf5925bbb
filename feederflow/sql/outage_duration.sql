-- Mean and longest outage duration and outage count per area and band.
WITH log AS {outage_log}
SELECT area_name, service_band, AVG(duration_minutes) AS avg_duration_minutes,
       MAX(duration_minutes) AS max_duration_minutes, COUNT(*) AS outage_count
FROM log GROUP BY area_name, service_band ORDER BY avg_duration_minutes DESC NULLS LAST
