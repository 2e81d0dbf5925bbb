-- Unbroken successions of a meter's readings on one transformer.
WITH o AS (
    SELECT meter_id, transformer_id, event_time,
           CASE WHEN transformer_id = lag(transformer_id) OVER w THEN 0 ELSE 1 END AS moved
    FROM meter_readings WINDOW w AS (PARTITION BY meter_id ORDER BY event_time, transformer_id)
),
n AS (SELECT *, SUM(moved) OVER (PARTITION BY meter_id ORDER BY event_time, transformer_id) AS period FROM o),
p AS (
    SELECT meter_id, transformer_id, period, MIN(event_time) AS valid_from, MAX(event_time) AS last_reading_time,
           COUNT(*) AS reading_count
    FROM n GROUP BY 1, 2, 3
)
SELECT meter_id, transformer_id, make_timestamp(epoch_us(valid_from)) AS valid_from,
       make_timestamp(epoch_us(lead(valid_from) OVER w)) AS valid_to,
       make_timestamp(epoch_us(last_reading_time)) AS last_reading_time, reading_count,
       lead(valid_from) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY meter_id ORDER BY period)
