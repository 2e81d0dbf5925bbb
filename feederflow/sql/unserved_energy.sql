-- Energy and revenue lost to outages: normal load times the closed outages' duration.
WITH log AS {outage_log_next_reclose},
price AS {latest_tariffs},
normal AS (
    SELECT CAST(transformer_id AS INTEGER) AS transformer_id,
           CAST(SUM(CAST(load_kw AS DECIMAL(18, 6))) AS DOUBLE) / COUNT(load_kw) AS normal_load_kw
    FROM transformer_snapshots WHERE status IS DISTINCT FROM 'offline' GROUP BY 1 HAVING COUNT(load_kw) > 0
),
o AS (
    SELECT transformer_id, area_name, service_band, COUNT(*) AS outage_count,
           COUNT(*) FILTER (outage_end IS NULL) AS open_count,
           CAST(coalesce(SUM(CAST(duration_minutes AS DECIMAL(18, 2))), 0) AS DOUBLE) AS downtime_minutes
    FROM log GROUP BY 1, 2, 3
)
SELECT o.*, normal_load_kw, normal_load_kw * downtime_minutes / 60 AS unserved_kwh,
       normal_load_kw * downtime_minutes / 60 * coalesce(price.tariff_price_per_kwh, 0) AS lost_revenue_naira
FROM o LEFT JOIN normal USING (transformer_id) LEFT JOIN price ON price.service_band = o.service_band
