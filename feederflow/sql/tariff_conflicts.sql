-- Band and start dates with more than one tariff row.
SELECT service_band, effective_from, COUNT(*) AS price_count,
       MIN(tariff_price_per_kwh) AS min_price, MAX(tariff_price_per_kwh) AS max_price,
       effective_from = (SELECT MAX(b2.effective_from) FROM band_tariffs b2 WHERE b2.service_band = b.service_band) AS is_latest
FROM band_tariffs b GROUP BY service_band, effective_from HAVING COUNT(*) > 1
