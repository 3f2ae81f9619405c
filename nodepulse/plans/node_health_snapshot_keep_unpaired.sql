-- Node health where a latest response row without any CPU row in the band is
-- kept once with NULL CPU columns; only nodes with no latest response row at
-- all get default rows.
WITH resp AS (
    SELECT r.*
    FROM response_samples r
    WHERE r.node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND r.sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND
      AND r.sampled_at <= TIMESTAMP '$as_of'
), latest AS (
    SELECT r.*
    FROM resp r
    JOIN (SELECT node_id, max(sampled_at) AS newest FROM resp GROUP BY node_id) m
      ON r.node_id = m.node_id AND r.sampled_at = m.newest
), cpu AS (
    SELECT * FROM cpu_samples WHERE sampled_at <= TIMESTAMP '$as_of'
), pairs AS (
    SELECT l.node_id, l.sampled_at, c.sampled_at AS cpu_sampled_at,
           l.min_response_time, l.max_response_time, l.avg_response_time, l.percent_loss, l.availability,
           c.min_load, c.max_load, c.avg_load, c.total_memory,
           c.min_memory_used, c.max_memory_used, c.avg_memory_used, c.percent_memory_used,
           l.weight
    FROM latest l
    LEFT JOIN cpu c
      ON c.node_id = l.node_id
     AND c.sampled_at BETWEEN l.sampled_at - INTERVAL ($before) SECOND AND l.sampled_at + INTERVAL ($after) SECOND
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
       false AS is_filled,
       TIMESTAMP '$as_of' AS ingested_at
FROM pairs
UNION ALL
SELECT n.node_id, TIMESTAMP '$as_of', TIMESTAMP '$as_of',
       0, 0, 0, 100, 0.0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0,
       true, TIMESTAMP '$as_of'
FROM (SELECT DISTINCT node_id FROM node_catalog) n
WHERE n.node_id NOT IN (SELECT node_id FROM latest)
