-- Error-counter snapshot at one run time: every counted row at the newest time
-- of its (node, interface), plus a default row per silent catalogued
-- interface whose node is catalogued.
WITH counted AS (
    SELECT * FROM error_samples
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND
      AND sampled_at <= TIMESTAMP '$as_of'
), latest AS (
    SELECT c.*
    FROM counted c
    JOIN (SELECT node_id, interface_id, max(sampled_at) AS newest FROM counted GROUP BY node_id, interface_id) m
      ON c.node_id = m.node_id AND c.interface_id = m.interface_id AND c.sampled_at = m.newest
)
SELECT node_id, sampled_at, interface_id,
       CASE WHEN isnan(in_discards) THEN NULL ELSE in_discards END AS in_discards,
       CASE WHEN isnan(in_errors) THEN NULL ELSE in_errors END AS in_errors,
       CASE WHEN isnan(out_discards) THEN NULL ELSE out_discards END AS out_discards,
       CASE WHEN isnan(out_errors) THEN NULL ELSE out_errors END AS out_errors,
       CASE WHEN isnan(late_collisions) THEN NULL ELSE late_collisions END AS late_collisions,
       CASE WHEN isnan(crc_align_errors) THEN NULL ELSE crc_align_errors END AS crc_align_errors,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
       false AS is_filled,
       TIMESTAMP '$as_of' AS ingested_at
FROM latest
UNION ALL
SELECT i.node_id, TIMESTAMP '$as_of', i.interface_id, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, true, TIMESTAMP '$as_of'
FROM iface_catalog i
WHERE i.node_id IN (SELECT node_id FROM node_catalog)
  AND i.interface_id NOT IN (SELECT interface_id FROM latest)
