-- Compaction moves rows between files and changes none.
SELECT * FROM hot_metrics
