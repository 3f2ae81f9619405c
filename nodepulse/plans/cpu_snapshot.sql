-- CPU snapshot at one run time: every counted CPU row at its node's newest
-- time, plus a default row per silent catalogued node.
WITH cpu AS (
    SELECT c.*
    FROM cpu_samples c
    WHERE c.node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND c.sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND
      AND c.sampled_at <= TIMESTAMP '$as_of'
), latest AS (
    SELECT c.*
    FROM cpu c
    JOIN (SELECT node_id, max(sampled_at) AS newest FROM cpu GROUP BY node_id) m
      ON c.node_id = m.node_id AND c.sampled_at = m.newest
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
       false AS is_filled,
       TIMESTAMP '$as_of' AS ingested_at
FROM latest
UNION ALL
SELECT n.node_id, TIMESTAMP '$as_of', 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, true, TIMESTAMP '$as_of'
FROM (SELECT DISTINCT node_id FROM node_catalog) n
WHERE n.node_id NOT IN (SELECT node_id FROM latest)
