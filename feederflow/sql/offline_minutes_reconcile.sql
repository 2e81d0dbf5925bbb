-- Snapshot offline minutes against logged outage minutes per transformer and UTC day.
WITH log AS {outage_log},
s AS (
    SELECT transformer_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS date,
           COUNT(*) FILTER (WHERE status = 'offline') AS off_n
    FROM transformer_snapshots GROUP BY 1, 2
),
o AS (
    SELECT CAST(transformer_id AS BIGINT) AS transformer_id, CAST(outage_start AS DATE) AS date, COUNT(*) AS outage_count,
           SUM(CAST(duration_minutes AS DECIMAL(18, 4))) AS mins
    FROM log GROUP BY 1, 2
)
SELECT coalesce(s.transformer_id, o.transformer_id) AS transformer_id, coalesce(s.date, o.date) AS date,
       coalesce(s.off_n, 0) * 0.5 AS snapshot_offline_minutes,
       coalesce(o.outage_count, 0) AS outage_count,
       CAST(coalesce(o.mins, 0) AS DOUBLE) AS log_outage_minutes,
       CAST(coalesce(s.off_n, 0) * 0.5 - coalesce(o.mins, 0) AS DOUBLE) AS difference_minutes
FROM s FULL OUTER JOIN o ON s.transformer_id = o.transformer_id AND s.date = o.date
