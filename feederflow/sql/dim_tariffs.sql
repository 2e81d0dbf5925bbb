-- Tariff dimension: the whole price history.
SELECT service_band, tariff_price_per_kwh, effective_from, notes FROM band_tariffs
