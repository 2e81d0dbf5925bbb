-- Transformers seen in a feed without a location row, with per-feed row counts.
WITH ids AS (
    SELECT transformer_id, 1 AS m, 0 AS s, 0 AS e FROM meter_readings
    UNION ALL SELECT transformer_id, 0, 1, 0 FROM transformer_snapshots
    UNION ALL SELECT asset_id, 0, 0, 1 FROM breaker_events
)
SELECT transformer_id, SUM(m)::BIGINT AS meter_rows, SUM(s)::BIGINT AS snapshot_rows, SUM(e)::BIGINT AS event_rows
FROM ids WHERE transformer_id NOT IN (SELECT transformer_id FROM feeder_locations)
GROUP BY transformer_id
