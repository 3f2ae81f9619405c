-- Continuous error snapshots equal the error snapshot at every 300 s tick.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '$if_first', TIMESTAMP '$if_last', INTERVAL ($if_step) SECOND)) AS t
), counted AS (
    SELECT e.*, k.t FROM error_samples e JOIN ticks k
      ON e.sampled_at > k.t - INTERVAL ($lookback) SECOND AND e.sampled_at <= k.t
    WHERE e.node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
), latest AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(sampled_at) OVER (PARTITION BY t, node_id, interface_id) AS newest FROM counted
    ) WHERE sampled_at = newest
)
SELECT node_id, sampled_at, interface_id,
       CASE WHEN isnan(in_discards) THEN NULL ELSE in_discards END AS in_discards,
       CASE WHEN isnan(in_errors) THEN NULL ELSE in_errors END AS in_errors,
       CASE WHEN isnan(out_discards) THEN NULL ELSE out_discards END AS out_discards,
       CASE WHEN isnan(out_errors) THEN NULL ELSE out_errors END AS out_errors,
       CASE WHEN isnan(late_collisions) THEN NULL ELSE late_collisions END AS late_collisions,
       CASE WHEN isnan(crc_align_errors) THEN NULL ELSE crc_align_errors END AS crc_align_errors,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
       false AS is_filled, t AS ingested_at
FROM latest
UNION ALL
SELECT i.node_id, k.t, i.interface_id, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, true, k.t
FROM iface_catalog i CROSS JOIN ticks k
WHERE i.node_id IN (SELECT node_id FROM node_catalog)
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.interface_id = i.interface_id AND l.t = k.t)
