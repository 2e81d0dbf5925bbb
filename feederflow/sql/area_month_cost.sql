-- Cost and energy of areas starting with 'Harbour' (case and leading spaces ignored) in March 2026.
WITH by_area AS {billing_by_area},
m AS (
    SELECT * FROM by_area
    WHERE date >= DATE '2026-03-01' AND date < DATE '2026-04-01'
      AND starts_with(lower(ltrim(area_name)), 'harbour')
)
SELECT 'Harbour' AS area_prefix, DATE '2026-03-01' AS month_start,
       CAST(SUM(CAST(total_cost_naira AS DECIMAL(18, 4))) AS DOUBLE) AS total_cost_naira,
       CAST(SUM(CAST(total_kwh AS DECIMAL(18, 6))) AS DOUBLE) AS total_kwh,
       COUNT(DISTINCT area_name) AS matched_areas
FROM m
