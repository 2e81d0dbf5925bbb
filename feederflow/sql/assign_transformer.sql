-- Round-robin transformer per meter against the transformers its readings carry.
WITH m AS (
    SELECT meter_id, ((meter_id - 1) % 5 + 5) % 5 + 1 AS assigned, transformer_id FROM meter_readings
)
SELECT meter_id, CAST(MAX(assigned) AS BIGINT) AS assigned_transformer_id,
       COUNT(DISTINCT transformer_id) AS reported_transformer_count,
       bool_and(transformer_id = assigned) AS matches
FROM m GROUP BY meter_id
