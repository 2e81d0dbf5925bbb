-- Meter-days whose energy per reading is at least 3x or at most a third of the median of the previous 7 days.
WITH billing AS {billing_summary},
daily AS (
    SELECT meter_id, date, CAST(SUM(CAST(total_kwh AS DECIMAL(18, 4))) * 10000 AS HUGEINT) AS kwh,
           CAST(SUM(reading_count) AS BIGINT) AS readings
    FROM billing WHERE total_kwh IS NOT NULL GROUP BY meter_id, date
),
u AS (SELECT *, CAST(sign(kwh) * ((2 * abs(kwh) * 10000 + readings) // (2 * readings)) AS BIGINT) AS units FROM daily),
scored AS (
    SELECT *, median(units) OVER w AS base, COUNT(*) OVER w AS baseline_days
    FROM u
    WINDOW w AS (PARTITION BY meter_id ORDER BY CAST(date - DATE '1970-01-01' AS BIGINT) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT meter_id, date, CAST(kwh AS DOUBLE) / 10000 AS total_kwh, readings AS reading_count,
       units / 100000 AS wh_per_reading, base / 100000 AS baseline_wh_per_reading, baseline_days, units / base AS ratio,
       CASE WHEN units >= 3 * base THEN 'high' ELSE 'low' END AS direction
FROM scored WHERE baseline_days >= 3 AND base > 0 AND (units >= 3 * base OR 3 * units <= base)
