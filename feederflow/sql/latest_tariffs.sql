-- Current price per band: greatest start date, highest non-null price on a tie.
SELECT b.service_band, b.effective_from, MAX(b.tariff_price_per_kwh) AS tariff_price_per_kwh, COUNT(*) AS price_count
FROM band_tariffs b
WHERE b.effective_from = (SELECT MAX(b2.effective_from) FROM band_tariffs b2 WHERE b2.service_band = b.service_band)
GROUP BY b.service_band, b.effective_from
