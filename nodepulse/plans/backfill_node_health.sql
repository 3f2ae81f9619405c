-- Node health at every tick of the 240 s schedule, in one statement.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '$nh_first', TIMESTAMP '$nh_last', INTERVAL ($nh_step) SECOND)) AS t
), resp AS (
    SELECT r.*, k.t
    FROM response_samples r JOIN ticks k
      ON r.sampled_at > k.t - INTERVAL ($lookback) SECOND AND r.sampled_at <= k.t
    WHERE r.node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
), latest AS (
    SELECT * EXCLUDE (newest) FROM (SELECT *, max(sampled_at) OVER (PARTITION BY t, node_id) AS newest FROM resp)
    WHERE sampled_at = newest
), pairs AS (
    SELECT l.t, l.node_id, l.sampled_at, c.sampled_at AS cpu_sampled_at,
           l.min_response_time, l.max_response_time, l.avg_response_time, l.percent_loss, l.availability,
           c.min_load, c.max_load, c.avg_load, c.total_memory,
           c.min_memory_used, c.max_memory_used, c.avg_memory_used, c.percent_memory_used, l.weight
    FROM latest l JOIN cpu_samples c
      ON c.node_id = l.node_id
     AND c.sampled_at BETWEEN l.sampled_at - INTERVAL ($before) SECOND AND l.sampled_at + INTERVAL ($after) SECOND
     AND c.sampled_at <= l.t
)
SELECT node_id, sampled_at, cpu_sampled_at,
       CASE WHEN isnan(min_response_time) THEN NULL ELSE CAST(trunc(min_response_time) AS BIGINT) END AS min_response_time,
       CASE WHEN isnan(max_response_time) THEN NULL ELSE CAST(trunc(max_response_time) AS BIGINT) END AS max_response_time,
       CASE WHEN isnan(avg_response_time) THEN NULL ELSE CAST(trunc(avg_response_time) AS BIGINT) END AS avg_response_time,
       CASE WHEN isnan(percent_loss) THEN NULL ELSE CAST(trunc(percent_loss) AS BIGINT) END AS percent_loss,
       CASE WHEN isnan(availability) THEN NULL ELSE availability END AS availability,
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
FROM pairs
UNION ALL
SELECT n.node_id, k.t, k.t, 0, 0, 0, 100, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, true, k.t
FROM (SELECT DISTINCT node_id FROM node_catalog) n CROSS JOIN ticks k
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.node_id = n.node_id AND p.t = k.t)
