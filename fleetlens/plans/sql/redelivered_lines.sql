-- Lines whose exact text was delivered before under a smaller seq.
SELECT seq, first_seq, value FROM (
  SELECT seq, value, min(seq) OVER (PARTITION BY value) AS first_seq FROM live_lines WHERE value <> '') t
WHERE seq > first_seq
