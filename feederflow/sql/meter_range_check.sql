-- Readings breaking a documented range, with the sorted names of the broken rules.
WITH c AS (
    SELECT meter_id, transformer_id, make_timestamp(epoch_us(event_time)) AS event_time,
           make_timestamp(epoch_us(ingestion_time)) AS ingestion_time,
           list_sort(list_filter([
               CASE WHEN voltage_v IS NULL OR current_a IS NULL OR power_kw IS NULL OR power_factor IS NULL
                         OR energy_kwh_interval IS NULL THEN 'missing_measure' END,
               CASE WHEN voltage_v IS NOT NULL AND voltage_v <> 0 AND NOT (voltage_v BETWEEN 220 AND 240) THEN 'voltage_range' END,
               CASE WHEN current_a IS NOT NULL AND current_a <> 0 AND NOT (current_a BETWEEN 2 AND 30) THEN 'current_range' END,
               CASE WHEN power_factor IS NOT NULL AND NOT (power_factor BETWEEN 0.92 AND 0.99) THEN 'power_factor_range' END
           ], lambda x: x IS NOT NULL)) AS broken_rules
    FROM meter_readings
)
SELECT * FROM c WHERE len(broken_rules) > 0
