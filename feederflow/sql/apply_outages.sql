-- Readings with volts, amps, power and energy zeroed while an outage of their transformer covers them.
WITH log AS {outage_log},
r AS (
    SELECT m.*, EXISTS (
        SELECT 1 FROM log o
        WHERE o.transformer_id = m.transformer_id AND o.outage_start <= make_timestamp(epoch_us(m.event_time))
          AND (o.outage_end IS NULL OR (make_timestamp(epoch_us(m.event_time)) < o.outage_end AND o.outage_end > o.outage_start))
    ) AS in_outage
    FROM meter_readings m
)
SELECT meter_id, transformer_id, make_timestamp(epoch_us(event_time)) AS event_time,
       CASE WHEN in_outage THEN 0.0 ELSE voltage_v END AS voltage_v,
       CASE WHEN in_outage THEN 0.0 ELSE current_a END AS current_a,
       CASE WHEN in_outage THEN 0.0 ELSE power_kw END AS power_kw,
       power_factor,
       CASE WHEN in_outage THEN 0.0 ELSE energy_kwh_interval END AS energy_kwh_interval,
       make_timestamp(epoch_us(ingestion_time)) AS ingestion_time, in_outage
FROM r
