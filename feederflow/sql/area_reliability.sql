-- Customer interruptions and customer minutes per area; a trip ends at the next event if that is a reclose.
WITH log AS {outage_log_next_reclose},
mpt AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id, COUNT(DISTINCT meter_id) AS meters
    FROM meter_readings GROUP BY 1
),
cust AS (
    SELECT l.area_name, COUNT(DISTINCT meter_id) AS customers
    FROM meter_readings LEFT JOIN feeder_locations l USING (transformer_id) GROUP BY l.area_name
),
hits AS (
    SELECT log.area_name, COUNT(*) AS outage_count, SUM(coalesce(mpt.meters, 0)) AS interruptions,
           SUM(CASE WHEN duration_minutes IS NOT NULL THEN CAST(duration_minutes AS DECIMAL(18, 2)) * coalesce(mpt.meters, 0) END) AS cm
    FROM log LEFT JOIN mpt USING (transformer_id) GROUP BY log.area_name
)
SELECT coalesce(cust.area_name, hits.area_name) AS area_name,
       CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(outage_count, 0) AS BIGINT) AS outage_count,
       CAST(coalesce(interruptions, 0) AS BIGINT) AS customer_interruptions,
       CAST(cm AS DOUBLE) AS customer_minutes,
       CASE WHEN coalesce(customers, 0) > 0 THEN coalesce(interruptions, 0) / customers END AS saifi,
       CASE WHEN coalesce(customers, 0) > 0 THEN CAST(cm AS DOUBLE) / customers END AS saidi
FROM cust FULL OUTER JOIN hits ON cust.area_name IS NOT DISTINCT FROM hits.area_name
