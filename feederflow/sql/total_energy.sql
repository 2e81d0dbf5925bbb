-- Total billed energy over all billing_by_area rows.
WITH by_area AS {billing_by_area}
SELECT CAST(SUM(CAST(total_kwh AS DECIMAL(18, 6))) AS DOUBLE) AS total_kwh_consumed FROM by_area
