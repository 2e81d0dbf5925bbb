-- Total energy and cost per area over all days, highest cost first.
WITH by_area AS {billing_by_area}
SELECT area_name,
       CAST(SUM(CAST(total_kwh AS DECIMAL(18, 6))) AS DOUBLE) AS total_kwh,
       CAST(SUM(CAST(total_cost_naira AS DECIMAL(18, 4))) AS DOUBLE) AS total_cost_naira
FROM by_area GROUP BY area_name ORDER BY total_cost_naira DESC
