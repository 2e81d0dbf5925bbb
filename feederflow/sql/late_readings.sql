-- Readings more than 15 minutes behind the newest event time landed strictly earlier.
WITH t AS (
    SELECT epoch_us(ingestion_time) AS ing, MAX(epoch_us(event_time)) AS m FROM meter_readings GROUP BY 1
),
nb AS (
    SELECT ing, MAX(m) OVER (ORDER BY ing ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM t
)
SELECT r.meter_id, r.transformer_id, make_timestamp(epoch_us(r.event_time)) AS event_time,
       make_timestamp(epoch_us(r.ingestion_time)) AS ingestion_time,
       (nb.newest - epoch_us(r.event_time)) / 1e6 AS lateness_s
FROM meter_readings r JOIN nb ON epoch_us(r.ingestion_time) = nb.ing
WHERE nb.newest IS NOT NULL AND epoch_us(r.event_time) < nb.newest - 900000000
