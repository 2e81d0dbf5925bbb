-- Landing delay per feed in seconds.
WITH l AS (
    SELECT 'meter_readings' AS source, epoch_us(ingestion_time) - epoch_us(event_time) AS us FROM meter_readings
    UNION ALL SELECT 'transformer_snapshots', epoch_us(ingestion_time) - epoch_us(event_time) FROM transformer_snapshots
    UNION ALL SELECT 'breaker_events', epoch_us(ingestion_time) - epoch_us(event_time) FROM breaker_events
)
SELECT source, COUNT(*) AS row_count, MIN(us) / 1e6 AS min_latency_s, MAX(us) / 1e6 AS max_latency_s,
       CAST(SUM(us) AS DOUBLE) / (COUNT(*) * 1e6) AS avg_latency_s,
       COUNT(*) FILTER (WHERE us > 20000000) AS over_bound_count,
       COUNT(*) FILTER (WHERE us < 0) AS negative_count
FROM l GROUP BY source
