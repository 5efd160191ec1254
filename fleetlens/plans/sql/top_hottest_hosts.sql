-- The ten hottest hosts ever.
SELECT CAST(row_number() OVER (ORDER BY max_temp_c DESC, host_id) AS INTEGER) AS rank,
       host_id, max_temp_c, readings
FROM (SELECT host_id, max(temp_c) AS max_temp_c, count(*) AS readings
      FROM hot_metrics WHERE host_id IS NOT NULL GROUP BY host_id) h
WHERE max_temp_c IS NOT NULL
QUALIFY rank <= 10
