-- Trips paired with the immediately following trip-or-reclose event of their transformer.
WITH e AS (
    SELECT event_id, CAST(asset_id AS INTEGER) AS transformer_id, event_type, event_time,
           CASE WHEN event_type = 'breaker_trip' THEN 0 ELSE 1 END AS k
    FROM breaker_events WHERE event_type IN ('breaker_trip', 'breaker_reclose')
),
n AS (
    SELECT *, lead(event_type) OVER w AS nt, lead(event_id) OVER w AS nid, lead(event_time) OVER w AS ntime
    FROM e WINDOW w AS (PARTITION BY transformer_id ORDER BY event_time, event_id, k)
),
p AS (
    SELECT event_id AS trip_event_id, CASE WHEN nt = 'breaker_reclose' THEN nid END AS reclose_event_id,
           transformer_id, event_time AS outage_start, CASE WHEN nt = 'breaker_reclose' THEN ntime END AS outage_end
    FROM n WHERE event_type = 'breaker_trip'
),
d AS (SELECT *, (epoch_us(outage_end) // 1000000) - (epoch_us(outage_start) // 1000000) AS secs FROM p)
SELECT d.trip_event_id, d.reclose_event_id, d.transformer_id, l.area_name, l.service_band,
       make_timestamp(epoch_us(d.outage_start)) AS outage_start, make_timestamp(epoch_us(d.outage_end)) AS outage_end,
       CAST(sign(secs) * ((2 * abs(secs) * 100 + 60) // 120) AS DOUBLE) / 100 AS duration_minutes,
       l.latitude, l.longitude
FROM d LEFT JOIN (SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, service_band, latitude, longitude FROM feeder_locations) l
USING (transformer_id)
