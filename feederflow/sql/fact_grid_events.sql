-- Silver event fact: asset renamed to transformer, trips and recloses labelled.
SELECT event_id, CAST(asset_id AS INTEGER) AS transformer_id, asset_type, event_type,
       CASE WHEN event_type = 'breaker_trip' THEN 'outage_start'
            WHEN event_type = 'breaker_reclose' THEN 'outage_end' ELSE 'unknown' END AS event_direction,
       coalesce(event_type = 'breaker_trip', false) AS is_trip,
       make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(ingestion_time)) AS ingestion_time
FROM breaker_events
