-- Per transformer and UTC day: peak window load, its start and load percent, the day's mean.
WITH demand AS {area_demand},
d AS (SELECT *, CAST(window_start AS DATE) AS date FROM demand),
peak AS (
    SELECT transformer_id, date, total_load_kw, window_start, load_pct,
           row_number() OVER (PARTITION BY transformer_id, date ORDER BY total_load_kw DESC, window_start) AS rn
    FROM d WHERE total_load_kw IS NOT NULL
),
agg AS (SELECT transformer_id, date, AVG(total_load_kw) AS avg_load_kw, COUNT(*) AS window_count FROM d GROUP BY 1, 2)
SELECT agg.transformer_id, agg.date, peak.total_load_kw AS peak_load_kw, peak.window_start AS peak_window_start,
       peak.load_pct AS peak_load_pct, agg.avg_load_kw, agg.window_count
FROM agg LEFT JOIN peak ON agg.transformer_id = peak.transformer_id AND agg.date = peak.date AND peak.rn = 1
