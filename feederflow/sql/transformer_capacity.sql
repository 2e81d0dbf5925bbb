-- Capacity profile per transformer over all snapshots.
SELECT transformer_id, MAX(capacity_kva) AS capacity_kva, MIN(capacity_kva) AS min_capacity_kva,
       COUNT(DISTINCT capacity_kva) AS capacity_values, COUNT(*) AS snapshot_count
FROM transformer_snapshots GROUP BY transformer_id
