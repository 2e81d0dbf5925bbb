-- Whole-history outage record per transformer.
WITH log AS {outage_log}
SELECT transformer_id, MAX(area_name) AS area_name, MAX(service_band) AS service_band,
       COUNT(*) AS outage_count, COUNT(*) FILTER (WHERE outage_end IS NULL) AS open_count,
       CAST(SUM(CAST(duration_minutes AS DECIMAL(18, 4))) AS DOUBLE) AS total_downtime_minutes,
       AVG(duration_minutes) AS avg_duration_minutes,
       MIN(outage_start) AS first_outage_start, MAX(outage_start) AS last_outage_start
FROM log GROUP BY transformer_id
