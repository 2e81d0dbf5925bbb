-- Event ids parsed as EVT_<transformer>_<epoch ms>_<4 digits> and compared with the row.
WITH p AS (
    SELECT event_id, asset_id, event_time,
           CASE WHEN regexp_full_match(event_id, 'EVT_[0-9]+_[0-9]+_[0-9]{4}') THEN
               TRY_CAST(regexp_extract(event_id, '^EVT_([0-9]+)_([0-9]+)_', 1) AS BIGINT) END AS tid,
           CASE WHEN regexp_full_match(event_id, 'EVT_[0-9]+_[0-9]+_[0-9]{4}') THEN
               TRY_CAST(regexp_extract(event_id, '^EVT_([0-9]+)_([0-9]+)_', 2) AS BIGINT) END AS ms
    FROM breaker_events
)
SELECT event_id, asset_id, make_timestamp(epoch_us(event_time)) AS event_time,
       CASE WHEN ms IS NOT NULL THEN tid END AS id_transformer_id,
       CASE WHEN tid IS NOT NULL THEN make_timestamp(ms * 1000) END AS id_time,
       CASE WHEN tid IS NOT NULL AND ms IS NOT NULL THEN tid = asset_id END AS id_matches_asset,
       CASE WHEN tid IS NOT NULL AND ms IS NOT NULL THEN (ms * 1000 - epoch_us(event_time)) / 1e6 END AS id_time_gap_s
FROM p
