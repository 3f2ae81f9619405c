-- Traffic snapshot at one run time, in local wall-clock time: every counted
-- row at the newest time of its (node, interface), plus a default row per
-- silent catalogued interface whose node is catalogued.
WITH tr AS (
    SELECT t.* EXCLUDE (sampled_at_utc),
           CAST(t.sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at
    FROM traffic_samples t
), counted AS (
    SELECT * FROM tr
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND
      AND sampled_at <= TIMESTAMP '$as_of'
), latest AS (
    SELECT c.*
    FROM counted c
    JOIN (SELECT node_id, interface_id, max(sampled_at) AS newest FROM counted GROUP BY node_id, interface_id) m
      ON c.node_id = m.node_id AND c.interface_id = m.interface_id AND c.sampled_at = m.newest
)
SELECT interface_id, sampled_at, node_id,
       CASE WHEN isnan(in_avg_bps) THEN NULL ELSE in_avg_bps END AS in_avg_bps,
       CASE WHEN isnan(in_min_bps) THEN NULL ELSE in_min_bps END AS in_min_bps,
       CASE WHEN isnan(in_max_bps) THEN NULL ELSE in_max_bps END AS in_max_bps,
       CASE WHEN isnan(in_total_bytes) THEN NULL ELSE in_total_bytes END AS in_total_bytes,
       CASE WHEN isnan(in_total_pkts) THEN NULL ELSE in_total_pkts END AS in_total_pkts,
       CASE WHEN isnan(in_avg_unicast_pkts) THEN NULL ELSE in_avg_unicast_pkts END AS in_avg_unicast_pkts,
       CASE WHEN isnan(in_min_unicast_pkts) THEN NULL ELSE in_min_unicast_pkts END AS in_min_unicast_pkts,
       CASE WHEN isnan(in_max_unicast_pkts) THEN NULL ELSE in_max_unicast_pkts END AS in_max_unicast_pkts,
       CASE WHEN isnan(in_avg_multicast_pkts) THEN NULL ELSE in_avg_multicast_pkts END AS in_avg_multicast_pkts,
       CASE WHEN isnan(in_min_multicast_pkts) THEN NULL ELSE in_min_multicast_pkts END AS in_min_multicast_pkts,
       CASE WHEN isnan(in_max_multicast_pkts) THEN NULL ELSE in_max_multicast_pkts END AS in_max_multicast_pkts,
       CASE WHEN isnan(out_avg_bps) THEN NULL ELSE out_avg_bps END AS out_avg_bps,
       CASE WHEN isnan(out_min_bps) THEN NULL ELSE out_min_bps END AS out_min_bps,
       CASE WHEN isnan(out_max_bps) THEN NULL ELSE out_max_bps END AS out_max_bps,
       CASE WHEN isnan(out_total_bytes) THEN NULL ELSE out_total_bytes END AS out_total_bytes,
       CASE WHEN isnan(out_total_pkts) THEN NULL ELSE out_total_pkts END AS out_total_pkts,
       CASE WHEN isnan(out_avg_unicast_pkts) THEN NULL ELSE out_avg_unicast_pkts END AS out_avg_unicast_pkts,
       CASE WHEN isnan(out_min_unicast_pkts) THEN NULL ELSE out_min_unicast_pkts END AS out_min_unicast_pkts,
       CASE WHEN isnan(out_max_unicast_pkts) THEN NULL ELSE out_max_unicast_pkts END AS out_max_unicast_pkts,
       CASE WHEN isnan(out_avg_multicast_pkts) THEN NULL ELSE out_avg_multicast_pkts END AS out_avg_multicast_pkts,
       CASE WHEN isnan(out_min_multicast_pkts) THEN NULL ELSE out_min_multicast_pkts END AS out_min_multicast_pkts,
       CASE WHEN isnan(out_max_multicast_pkts) THEN NULL ELSE out_max_multicast_pkts END AS out_max_multicast_pkts,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
       false AS is_filled,
       TIMESTAMP '$as_of' AS ingested_at
FROM latest
UNION ALL
SELECT i.interface_id, TIMESTAMP '$as_of', i.node_id, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, true, TIMESTAMP '$as_of'
FROM iface_catalog i
WHERE i.node_id IN (SELECT node_id FROM node_catalog)
  AND i.interface_id NOT IN (SELECT interface_id FROM latest)
