-- Silver transformer fact with load percent (kW over kVA) and the exact offline flag.
SELECT CAST(transformer_id AS INTEGER) AS transformer_id, CAST(capacity_kva AS INTEGER) AS capacity_kva, load_kw,
       CASE WHEN capacity_kva IS NULL OR capacity_kva = 0 OR load_kw IS NULL THEN NULL ELSE
           CAST(sign(CAST(load_kw * 100 AS HUGEINT)) * sign(capacity_kva)
                * ((2 * abs(CAST(round(load_kw * 100) AS HUGEINT)) * 100 + abs(capacity_kva)) // (2 * abs(capacity_kva))) AS DOUBLE) / 100
       END AS load_pct,
       status, coalesce(status = 'offline', false) AS is_offline,
       make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(ingestion_time)) AS ingestion_time
FROM transformer_snapshots
