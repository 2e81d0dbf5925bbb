-- Recloses whose rank exceeds their transformer's trip count.
WITH r AS (
    SELECT event_id AS reclose_event_id, asset_id AS transformer_id, event_time,
           row_number() OVER (PARTITION BY asset_id ORDER BY event_time, event_id) AS reclose_rank
    FROM breaker_events WHERE event_type = 'breaker_reclose'
),
t AS (SELECT asset_id AS transformer_id, COUNT(*) AS trips FROM breaker_events WHERE event_type = 'breaker_trip' GROUP BY 1)
SELECT r.reclose_event_id, r.transformer_id, make_timestamp(epoch_us(r.event_time)) AS event_time, CAST(r.reclose_rank AS INTEGER) AS reclose_rank
FROM r LEFT JOIN t USING (transformer_id)
WHERE r.reclose_rank > coalesce(t.trips, 0)
