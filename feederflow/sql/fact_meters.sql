-- Silver meter fact: ids as int, every row kept.
SELECT CAST(meter_id AS INTEGER) AS meter_id, CAST(transformer_id AS INTEGER) AS transformer_id,
       voltage_v, current_a, power_kw, power_factor, energy_kwh_interval,
       make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(ingestion_time)) AS ingestion_time
FROM meter_readings
