-- Interface traffic at every tick of the 300 s schedule, in one statement.
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMP '$if_first', TIMESTAMP '$if_last', INTERVAL ($if_step) SECOND)) AS t
), tr AS (
    SELECT * EXCLUDE (sampled_at_utc), CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at
    FROM traffic_samples
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
), counted AS (
    SELECT r.*, k.t FROM tr r JOIN ticks k ON r.sampled_at > k.t - INTERVAL ($lookback) SECOND AND r.sampled_at <= k.t
), latest AS (
    SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(sampled_at) OVER (PARTITION BY t, node_id, interface_id) AS newest FROM counted
    ) WHERE sampled_at = newest
)
SELECT l.interface_id, l.sampled_at, l.node_id,
       CASE WHEN isnan(l.in_avg_bps) THEN NULL ELSE l.in_avg_bps END AS in_avg_bps,
       CASE WHEN isnan(l.in_min_bps) THEN NULL ELSE l.in_min_bps END AS in_min_bps,
       CASE WHEN isnan(l.in_max_bps) THEN NULL ELSE l.in_max_bps END AS in_max_bps,
       CASE WHEN isnan(l.in_total_bytes) THEN NULL ELSE l.in_total_bytes END AS in_total_bytes,
       CASE WHEN isnan(l.in_total_pkts) THEN NULL ELSE l.in_total_pkts END AS in_total_pkts,
       CASE WHEN isnan(l.in_avg_unicast_pkts) THEN NULL ELSE l.in_avg_unicast_pkts END AS in_avg_unicast_pkts,
       CASE WHEN isnan(l.in_min_unicast_pkts) THEN NULL ELSE l.in_min_unicast_pkts END AS in_min_unicast_pkts,
       CASE WHEN isnan(l.in_max_unicast_pkts) THEN NULL ELSE l.in_max_unicast_pkts END AS in_max_unicast_pkts,
       CASE WHEN isnan(l.in_avg_multicast_pkts) THEN NULL ELSE l.in_avg_multicast_pkts END AS in_avg_multicast_pkts,
       CASE WHEN isnan(l.in_min_multicast_pkts) THEN NULL ELSE l.in_min_multicast_pkts END AS in_min_multicast_pkts,
       CASE WHEN isnan(l.in_max_multicast_pkts) THEN NULL ELSE l.in_max_multicast_pkts END AS in_max_multicast_pkts,
       CASE WHEN isnan(l.out_avg_bps) THEN NULL ELSE l.out_avg_bps END AS out_avg_bps,
       CASE WHEN isnan(l.out_min_bps) THEN NULL ELSE l.out_min_bps END AS out_min_bps,
       CASE WHEN isnan(l.out_max_bps) THEN NULL ELSE l.out_max_bps END AS out_max_bps,
       CASE WHEN isnan(l.out_total_bytes) THEN NULL ELSE l.out_total_bytes END AS out_total_bytes,
       CASE WHEN isnan(l.out_total_pkts) THEN NULL ELSE l.out_total_pkts END AS out_total_pkts,
       CASE WHEN isnan(l.out_avg_unicast_pkts) THEN NULL ELSE l.out_avg_unicast_pkts END AS out_avg_unicast_pkts,
       CASE WHEN isnan(l.out_min_unicast_pkts) THEN NULL ELSE l.out_min_unicast_pkts END AS out_min_unicast_pkts,
       CASE WHEN isnan(l.out_max_unicast_pkts) THEN NULL ELSE l.out_max_unicast_pkts END AS out_max_unicast_pkts,
       CASE WHEN isnan(l.out_avg_multicast_pkts) THEN NULL ELSE l.out_avg_multicast_pkts END AS out_avg_multicast_pkts,
       CASE WHEN isnan(l.out_min_multicast_pkts) THEN NULL ELSE l.out_min_multicast_pkts END AS out_min_multicast_pkts,
       CASE WHEN isnan(l.out_max_multicast_pkts) THEN NULL ELSE l.out_max_multicast_pkts END AS out_max_multicast_pkts,
       CASE WHEN isnan(l.weight) THEN NULL ELSE l.weight END AS weight,
       false AS is_filled, l.t AS ingested_at
FROM latest l
UNION ALL
SELECT i.interface_id, k.t, i.node_id, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, true, k.t
FROM iface_catalog i CROSS JOIN ticks k
WHERE i.node_id IN (SELECT node_id FROM node_catalog)
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.interface_id = i.interface_id AND l.t = k.t)
