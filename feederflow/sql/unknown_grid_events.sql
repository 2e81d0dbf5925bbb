-- Breaker events that are neither exactly a trip nor exactly a reclose.
SELECT event_id, asset_id AS transformer_id, asset_type, event_type,
       make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(ingestion_time)) AS ingestion_time
FROM breaker_events
WHERE event_type IS NULL OR event_type NOT IN ('breaker_trip', 'breaker_reclose')
