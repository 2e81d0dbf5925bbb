-- Windows above 100 percent load, ranked per transformer.
WITH demand AS {area_demand}
SELECT transformer_id, area_name, window_start, load_pct, headroom_kva, headroom_kw,
       CAST(row_number() OVER (PARTITION BY transformer_id ORDER BY load_pct DESC, window_start) AS INTEGER) AS overload_rank
FROM demand WHERE load_pct > 100
