-- Power and interval energy recomputed from volts and amps, exact half-up rounding.
WITH r AS (
    SELECT meter_id, transformer_id, make_timestamp(epoch_us(event_time)) AS event_time,
           power_kw, energy_kwh_interval,
           ROUND(CAST(voltage_v AS DECIMAL(18, 4)) * CAST(current_a AS DECIMAL(18, 4)) / 1000, 3) AS kw
    FROM meter_readings
)
SELECT meter_id, transformer_id, event_time,
       power_kw AS reported_power_kw, CAST(kw AS DOUBLE) AS derived_power_kw,
       energy_kwh_interval AS reported_energy_kwh,
       CAST(sign(CAST(kw * 1000 AS HUGEINT)) * ((2 * abs(CAST(kw * 1000 AS HUGEINT)) * 30 * 100000 + 3600000) // 7200000) AS DOUBLE) / 100000 AS derived_energy_kwh
FROM r
