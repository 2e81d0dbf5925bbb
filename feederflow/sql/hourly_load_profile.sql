-- Mean and peak window load per transformer and UTC hour of day.
WITH demand AS {area_demand_meter_means}
SELECT transformer_id, MAX(area_name) AS area_name, CAST(hour(window_start) AS INTEGER) AS hour_of_day,
       AVG(total_load_kw) AS avg_load_kw, MAX(total_load_kw) AS peak_load_kw, AVG(load_pct) AS avg_load_pct,
       COUNT(*) AS window_count
FROM demand GROUP BY transformer_id, hour(window_start)
