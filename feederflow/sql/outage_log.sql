-- Gold outage log: the n-th trip of a transformer pairs with its n-th reclose.
WITH e AS (
    SELECT event_id, CAST(asset_id AS INTEGER) AS transformer_id, event_type, event_time FROM breaker_events
),
t AS (
    SELECT transformer_id, event_id AS trip_event_id, event_time AS outage_start,
           row_number() OVER (PARTITION BY transformer_id ORDER BY event_time, event_id) AS rn
    FROM e WHERE event_type = 'breaker_trip'
),
r AS (
    SELECT transformer_id, event_id AS reclose_event_id, event_time AS outage_end,
           row_number() OVER (PARTITION BY transformer_id ORDER BY event_time, event_id) AS rn
    FROM e WHERE event_type = 'breaker_reclose'
),
p AS (
    SELECT t.trip_event_id, r.reclose_event_id, t.transformer_id, t.outage_start, r.outage_end,
           (epoch_us(r.outage_end) // 1000000) - (epoch_us(t.outage_start) // 1000000) AS secs
    FROM t LEFT JOIN r ON t.transformer_id = r.transformer_id AND t.rn = r.rn
)
SELECT p.trip_event_id, p.reclose_event_id, p.transformer_id, l.area_name, l.service_band,
       make_timestamp(epoch_us(p.outage_start)) AS outage_start,
       make_timestamp(epoch_us(p.outage_end)) AS outage_end,
       CAST(sign(secs) * ((2 * abs(secs) * 100 + 60) // 120) AS DOUBLE) / 100 AS duration_minutes,
       l.latitude, l.longitude
FROM p LEFT JOIN (SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, service_band, latitude, longitude FROM feeder_locations) l
USING (transformer_id)
