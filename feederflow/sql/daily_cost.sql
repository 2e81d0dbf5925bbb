-- Daily cost and energy per area and band.
WITH by_area AS {billing_by_area}
SELECT date, area_name, service_band, total_cost_naira, total_kwh FROM by_area
ORDER BY date NULLS FIRST, area_name NULLS FIRST, service_band NULLS FIRST
