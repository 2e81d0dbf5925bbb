-- Whole-row repeats per landing feed (nulls equal nulls in GROUP BY).
SELECT 'meter_readings' AS source, SUM(n)::BIGINT AS row_count, COUNT(*) AS distinct_rows,
       (SUM(n) - COUNT(*))::BIGINT AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT COUNT(*) AS n FROM meter_readings GROUP BY meter_id, transformer_id, event_time, voltage_v, current_a, power_kw, power_factor, energy_kwh_interval, ingestion_time)
UNION ALL
SELECT 'transformer_snapshots' AS source, SUM(n)::BIGINT AS row_count, COUNT(*) AS distinct_rows,
       (SUM(n) - COUNT(*))::BIGINT AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT COUNT(*) AS n FROM transformer_snapshots GROUP BY transformer_id, event_time, load_kw, capacity_kva, status, ingestion_time)
UNION ALL
SELECT 'breaker_events' AS source, SUM(n)::BIGINT AS row_count, COUNT(*) AS distinct_rows,
       (SUM(n) - COUNT(*))::BIGINT AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT COUNT(*) AS n FROM breaker_events GROUP BY event_id, asset_type, asset_id, event_type, event_time, ingestion_time)
