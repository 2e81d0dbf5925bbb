-- Transformers above 80% of their rating on weekday evenings of at least 4 weeks in a row.
WITH meter_readings AS (SELECT * FROM load_survey),
d AS {area_demand_meter_means},
weeks AS (
    SELECT transformer_id, area_name, service_band, capacity_kva,
           date_diff('day', DATE '1970-01-05', CAST(date_trunc('week', window_start) AS DATE)) // 7 AS week,
           MAX(load_pct) AS peak
    FROM d WHERE isodow(window_start) <= 5 AND hour(window_start) BETWEEN 18 AND 21 GROUP BY 1, 2, 3, 4, 5
),
high AS (
    SELECT *, week - row_number() OVER (PARTITION BY transformer_id ORDER BY week) AS run FROM weeks WHERE peak > 80
),
runs AS (
    SELECT transformer_id, area_name, service_band, capacity_kva, run, COUNT(*) AS n, MAX(peak) AS peak
    FROM high GROUP BY 1, 2, 3, 4, 5
),
t AS (
    SELECT transformer_id, area_name, service_band, capacity_kva, MAX(n) AS longest_run_weeks,
           CAST(SUM(n) AS BIGINT) AS high_weeks, MAX(peak) AS peak_load_pct
    FROM runs GROUP BY 1, 2, 3, 4 HAVING MAX(n) >= 4
)
SELECT row_number() OVER (ORDER BY longest_run_weeks DESC, peak_load_pct DESC, transformer_id) AS upgrade_rank, *
FROM t
