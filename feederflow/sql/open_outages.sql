-- Outages without an end that started by 2026-03-16 00:00 UTC, with minutes open at that time.
WITH log AS {outage_log},
o AS (
    SELECT *, epoch_us(TIMESTAMP '2026-03-16 00:00:00') - epoch_us(outage_start) AS us FROM log
    WHERE outage_end IS NULL AND outage_start <= TIMESTAMP '2026-03-16 00:00:00'
)
SELECT trip_event_id, transformer_id, area_name, service_band, outage_start,
       CAST(sign(us) * ((2 * abs(us) * 100 + 60000000) // 120000000) AS DOUBLE) / 100 AS open_minutes
FROM o
