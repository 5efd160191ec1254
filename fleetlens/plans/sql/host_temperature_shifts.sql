-- The day that best parts each host's temperatures in two levels.
WITH r AS (SELECT host_id, CAST(timezone('UTC', timestamp) AS DATE) AS day, temp_c FROM hot_metrics
           WHERE host_id IS NOT NULL AND timestamp IS NOT NULL AND temp_c IS NOT NULL),
s AS (SELECT d.host_id, d.day AS shift_date, count(*) FILTER (WHERE r.day < d.day) AS readings_before, count(*) FILTER (WHERE r.day >= d.day) AS readings_after,
             avg(temp_c) FILTER (WHERE r.day < d.day) AS mean_before_c, avg(temp_c) FILTER (WHERE r.day >= d.day) AS mean_after_c,
             var_pop(temp_c) FILTER (WHERE r.day < d.day) * count(*) FILTER (WHERE r.day < d.day)
             + var_pop(temp_c) FILTER (WHERE r.day >= d.day) * count(*) FILTER (WHERE r.day >= d.day) AS error
      FROM (SELECT DISTINCT host_id, day FROM r) d JOIN r USING (host_id) GROUP BY ALL)
SELECT host_id, shift_date, readings_before, readings_after, mean_before_c, mean_after_c,
       round(abs(mean_before_c - mean_after_c) - 4 * sqrt(error / (readings_before + readings_after)) * sqrt(1 / readings_before + 1 / readings_after), 9) > 0 AS shifted
FROM s WHERE readings_before >= 20 AND readings_after >= 20
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY round(error, 6), shift_date) = 1
