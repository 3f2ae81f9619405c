-- Continuous CPU snapshots equal the CPU snapshot at every 300 s tick.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '$if_first', TIMESTAMP '$if_last', INTERVAL ($if_step) SECOND)) AS t
), counted AS (
    SELECT c.*, k.t FROM cpu_samples c JOIN ticks k
      ON c.sampled_at > k.t - INTERVAL ($lookback) SECOND AND c.sampled_at <= k.t
    WHERE c.node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
), latest AS (
    SELECT * EXCLUDE (newest) FROM (SELECT *, max(sampled_at) OVER (PARTITION BY t, node_id) AS newest FROM counted)
    WHERE sampled_at = newest
)
SELECT node_id, sampled_at,
       CASE WHEN isnan(min_load) THEN NULL ELSE CAST(trunc(min_load) AS BIGINT) END AS min_load,
       CASE WHEN isnan(max_load) THEN NULL ELSE CAST(trunc(max_load) AS BIGINT) END AS max_load,
       CASE WHEN isnan(avg_load) THEN NULL ELSE CAST(trunc(avg_load) AS BIGINT) END AS avg_load,
       CASE WHEN isnan(total_memory) THEN NULL ELSE CAST(trunc(total_memory) AS BIGINT) END AS total_memory,
       CASE WHEN isnan(min_memory_used) THEN NULL ELSE min_memory_used END AS min_memory_used,
       CASE WHEN isnan(max_memory_used) THEN NULL ELSE max_memory_used END AS max_memory_used,
       CASE WHEN isnan(avg_memory_used) THEN NULL ELSE avg_memory_used END AS avg_memory_used,
       CASE WHEN isnan(percent_memory_used) THEN NULL ELSE percent_memory_used END AS percent_memory_used,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
       false AS is_filled, t AS ingested_at
FROM latest
UNION ALL
SELECT n.node_id, k.t, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, true, k.t
FROM (SELECT DISTINCT node_id FROM node_catalog) n CROSS JOIN ticks k
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.node_id = n.node_id AND l.t = k.t)
