-- Mean windowed load and load percent per transformer with coordinates.
WITH demand AS {area_demand}
SELECT transformer_id, area_name, latitude, longitude,
       AVG(total_load_kw) AS avg_total_load_kw, AVG(load_pct) AS avg_load_pct
FROM demand GROUP BY transformer_id, area_name, latitude, longitude
ORDER BY avg_total_load_kw DESC NULLS LAST
