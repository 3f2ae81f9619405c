-- Silences longer than the look-back between consecutive response times per node.
WITH t AS (
    SELECT DISTINCT node_id, sampled_at FROM response_samples
    WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
), p AS (
    SELECT node_id, lag(sampled_at) OVER (PARTITION BY node_id ORDER BY sampled_at) AS gap_start, sampled_at AS gap_end FROM t
)
SELECT node_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds,
       node_id IN (SELECT node_id FROM node_catalog) AS in_catalog
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > $lookback * 1000000
