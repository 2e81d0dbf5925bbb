-- Daily billing at the tariff in force on each day (greatest start on or before it).
WITH d AS (
    SELECT CAST(meter_id AS INTEGER) AS meter_id, CAST(transformer_id AS INTEGER) AS transformer_id,
           CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS date,
           ROUND(SUM(CAST(energy_kwh_interval AS DECIMAL(18, 8))), 4) AS kwh,
           CAST(SUM(CAST(power_kw AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS p_units, COUNT(power_kw) AS p_n,
           CAST(SUM(CAST(power_factor AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS pf_units, COUNT(power_factor) AS pf_n,
           COUNT(*) AS reading_count
    FROM meter_readings GROUP BY 1, 2, 3
),
l AS (SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, service_band FROM feeder_locations),
u AS (SELECT d.*, l.area_name, l.service_band FROM d LEFT JOIN l USING (transformer_id)),
priced AS (
    SELECT u.*, (
        SELECT MAX(b.tariff_price_per_kwh) FROM band_tariffs b
        WHERE b.service_band = u.service_band AND b.effective_from = (
            SELECT MAX(b2.effective_from) FROM band_tariffs b2
            WHERE b2.service_band = u.service_band AND b2.effective_from <= u.date)
    ) AS price
    FROM u
)
SELECT meter_id, transformer_id, area_name, service_band, date, CAST(kwh AS DOUBLE) AS total_kwh,
       CASE WHEN p_n > 0 THEN CAST(sign(p_units) * ((2 * abs(p_units) * 100 + p_n * 1000000) // (2 * p_n * 1000000)) AS DOUBLE) / 100 END AS avg_power_kw,
       CASE WHEN pf_n > 0 THEN CAST(sign(pf_units) * ((2 * abs(pf_units) * 1000 + pf_n * 1000000) // (2 * pf_n * 1000000)) AS DOUBLE) / 1000 END AS avg_power_factor,
       price AS tariff_price_per_kwh,
       CAST(ROUND(kwh * coalesce(CAST(price AS DECIMAL(18, 4)), 0), 2) AS DOUBLE) AS estimated_cost_naira,
       reading_count
FROM priced
