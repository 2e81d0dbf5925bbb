-- Gold billing roll-up per date, area and band of the rounded per-meter values.
WITH billing AS {billing_summary}
SELECT date, area_name, service_band,
       CAST(ROUND(SUM(CAST(total_kwh AS DECIMAL(18, 6))), 4) AS DOUBLE) AS total_kwh,
       CAST(ROUND(SUM(CAST(estimated_cost_naira AS DECIMAL(18, 4))), 2) AS DOUBLE) AS total_cost_naira,
       COUNT(DISTINCT meter_id) AS active_meters
FROM billing GROUP BY date, area_name, service_band
