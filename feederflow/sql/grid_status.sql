WITH newest AS (
  SELECT transformer_id, max(event_time) AS snapshot_time FROM transformer_snapshots GROUP BY 1
), snapshots AS (
  SELECT s.transformer_id, n.snapshot_time, max(load_kw) AS load_kw, max(capacity_kva) AS capacity_kva, max(status) AS status
  FROM transformer_snapshots s JOIN newest n ON n.transformer_id = s.transformer_id AND n.snapshot_time = s.event_time
  GROUP BY 1, 2
), operations AS (
  SELECT asset_id AS transformer_id, event_type AS last_operation, event_time AS last_operation_time
  FROM breaker_events WHERE event_type IN ('breaker_trip', 'breaker_reclose')
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY event_time DESC, event_id DESC, event_type) = 1
), seen AS (
  SELECT transformer_id FROM transformer_snapshots UNION SELECT asset_id FROM breaker_events
)
SELECT transformer_id, snapshot_time, load_kw, capacity_kva,
  CAST(round(CAST(load_kw AS DECIMAL(24, 6)) * 100 / nullif(capacity_kva, 0), 2) AS DOUBLE) AS load_pct,
  status, last_operation, last_operation_time
FROM seen LEFT JOIN snapshots USING (transformer_id) LEFT JOIN operations USING (transformer_id)
