-- Top five transformers by outages starting in the Monday week holding 2026-03-11.
WITH log AS {outage_log},
c AS (
    SELECT transformer_id, MAX(area_name) AS area_name, COUNT(*) AS outage_count FROM log
    WHERE outage_start >= TIMESTAMP '2026-03-09 00:00:00' AND outage_start < TIMESTAMP '2026-03-16 00:00:00'
    GROUP BY transformer_id
)
SELECT CAST(row_number() OVER (ORDER BY outage_count DESC, transformer_id) AS INTEGER) AS rank,
       transformer_id, area_name, outage_count
FROM c ORDER BY outage_count DESC, transformer_id LIMIT 5
