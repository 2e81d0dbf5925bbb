-- Location dimension, values as stored.
SELECT CAST(transformer_id AS INTEGER) AS transformer_id, area_name, latitude, longitude, service_band FROM feeder_locations
