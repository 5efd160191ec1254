-- Hot rows with their UTC event date.
SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS event_date FROM hot_metrics
