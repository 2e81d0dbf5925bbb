-- Row count of each of the thirteen pipeline tables.
SELECT 'bronze_meters' AS table_name, (SELECT COUNT(*) FROM meter_readings) AS row_count
UNION ALL SELECT 'bronze_transformers', (SELECT COUNT(*) FROM transformer_snapshots)
UNION ALL SELECT 'bronze_grid_events', (SELECT COUNT(*) FROM breaker_events)
UNION ALL SELECT 'fact_meters', (SELECT COUNT(*) FROM meter_readings)
UNION ALL SELECT 'fact_transformers', (SELECT COUNT(*) FROM transformer_snapshots)
UNION ALL SELECT 'fact_grid_events', (SELECT COUNT(*) FROM breaker_events)
UNION ALL SELECT 'dim_locations', (SELECT COUNT(*) FROM feeder_locations)
UNION ALL SELECT 'dim_tariffs', (SELECT COUNT(*) FROM band_tariffs)
UNION ALL SELECT 'area_demand', (SELECT COUNT(*) FROM {area_demand})
UNION ALL SELECT 'transformer_health', (SELECT COUNT(*) FROM {transformer_health})
UNION ALL SELECT 'outage_log', (SELECT COUNT(*) FROM {outage_log})
UNION ALL SELECT 'billing_summary', (SELECT COUNT(*) FROM {billing_summary})
UNION ALL SELECT 'billing_by_area', (SELECT COUNT(*) FROM {billing_by_area})
