-- Trips at online-to-offline changes and recloses at the first online snapshot after offline.
WITH s AS (
    SELECT transformer_id, event_time, ingestion_time, coalesce(status = 'offline', false) AS off FROM transformer_snapshots
),
l AS (
    SELECT *, coalesce(lag(off) OVER (PARTITION BY transformer_id ORDER BY event_time, ingestion_time, off), false) AS prev_off
    FROM s
),
e AS (
    SELECT transformer_id, event_time, ingestion_time,
           CASE WHEN off AND NOT prev_off THEN 'breaker_trip' WHEN NOT off AND prev_off THEN 'breaker_reclose' END AS event_type
    FROM l
)
SELECT 'EVT_' || transformer_id || '_' || (epoch_us(event_time) // 1000) || '_' ||
       lpad(CAST((CASE WHEN event_type = 'breaker_trip' THEN 1 ELSE 2 END) * 1000
                 + (row_number() OVER (PARTITION BY transformer_id, epoch_us(event_time) // 1000, event_type
                                       ORDER BY event_time, ingestion_time) - 1) % 1000 AS VARCHAR), 4, '0') AS event_id,
       transformer_id, event_type, make_timestamp(epoch_us(event_time)) AS event_time
FROM e WHERE event_type IS NOT NULL
