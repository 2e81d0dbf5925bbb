-- Hourly load profile per transformer, weekdays and weekends (UTC) apart.
WITH demand AS {area_demand_meter_means}
SELECT transformer_id, MAX(area_name) AS area_name,
       CASE WHEN isodow(window_start) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(window_start) AS INTEGER) AS hour_of_day,
       AVG(total_load_kw) AS avg_load_kw, MAX(total_load_kw) AS peak_load_kw, AVG(load_pct) AS avg_load_pct,
       COUNT(*) AS window_count
FROM demand GROUP BY transformer_id, 3, 4
