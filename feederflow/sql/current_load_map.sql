-- Each transformer's most recent demand window.
WITH demand AS {area_demand},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY window_start DESC) AS rn FROM demand
)
SELECT transformer_id, area_name, latitude, longitude, window_start, window_end, total_load_kw, load_pct, headroom_kva
FROM ranked WHERE rn = 1
