-- Data-quality counters per telemetry feed.
WITH response_rows AS (SELECT * FROM response_samples),
cpu_rows AS (SELECT * FROM cpu_samples),
traffic_rows AS (SELECT * EXCLUDE (sampled_at_utc), CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at FROM traffic_samples),
errors_rows AS (SELECT * FROM error_samples)
SELECT 'response' AS feed,
       (SELECT count(*) FROM response_rows) AS rows,
       (SELECT count(*) FROM response_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM response_rows)) AS repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM response_rows))
         - (SELECT count(*) FROM (SELECT DISTINCT node_id, sampled_at FROM response_rows)) AS tied,
       (SELECT count(*) FILTER (WHERE min_response_time IS NULL) + count(*) FILTER (WHERE max_response_time IS NULL) + count(*) FILTER (WHERE avg_response_time IS NULL) + count(*) FILTER (WHERE percent_loss IS NULL) + count(*) FILTER (WHERE availability IS NULL) + count(*) FILTER (WHERE weight IS NULL) FROM response_rows) AS null_cells,
       (SELECT count(*) FILTER (WHERE isnan(min_response_time)) + count(*) FILTER (WHERE isnan(max_response_time)) + count(*) FILTER (WHERE isnan(avg_response_time)) + count(*) FILTER (WHERE isnan(percent_loss)) + count(*) FILTER (WHERE isnan(availability)) + count(*) FILTER (WHERE isnan(weight)) FROM response_rows) AS nan_cells,
       (SELECT count(*) FROM response_rows WHERE sampled_at < TIMESTAMP '$span_start' OR sampled_at > TIMESTAMP '$span_end') AS off_span,
       (SELECT count(*) FROM response_rows WHERE node_id NOT IN (SELECT node_id FROM node_catalog)) AS unknown_entity
UNION ALL
SELECT 'cpu' AS feed,
       (SELECT count(*) FROM cpu_rows) AS rows,
       (SELECT count(*) FROM cpu_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu_rows)) AS repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu_rows))
         - (SELECT count(*) FROM (SELECT DISTINCT node_id, sampled_at FROM cpu_rows)) AS tied,
       (SELECT count(*) FILTER (WHERE min_load IS NULL) + count(*) FILTER (WHERE max_load IS NULL) + count(*) FILTER (WHERE avg_load IS NULL) + count(*) FILTER (WHERE total_memory IS NULL) + count(*) FILTER (WHERE min_memory_used IS NULL) + count(*) FILTER (WHERE max_memory_used IS NULL) + count(*) FILTER (WHERE avg_memory_used IS NULL) + count(*) FILTER (WHERE percent_memory_used IS NULL) + count(*) FILTER (WHERE weight IS NULL) FROM cpu_rows) AS null_cells,
       (SELECT count(*) FILTER (WHERE isnan(min_load)) + count(*) FILTER (WHERE isnan(max_load)) + count(*) FILTER (WHERE isnan(avg_load)) + count(*) FILTER (WHERE isnan(total_memory)) + count(*) FILTER (WHERE isnan(min_memory_used)) + count(*) FILTER (WHERE isnan(max_memory_used)) + count(*) FILTER (WHERE isnan(avg_memory_used)) + count(*) FILTER (WHERE isnan(percent_memory_used)) + count(*) FILTER (WHERE isnan(weight)) FROM cpu_rows) AS nan_cells,
       (SELECT count(*) FROM cpu_rows WHERE sampled_at < TIMESTAMP '$span_start' OR sampled_at > TIMESTAMP '$span_end') AS off_span,
       (SELECT count(*) FROM cpu_rows WHERE node_id NOT IN (SELECT node_id FROM node_catalog)) AS unknown_entity
UNION ALL
SELECT 'traffic' AS feed,
       (SELECT count(*) FROM traffic_rows) AS rows,
       (SELECT count(*) FROM traffic_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_rows)) AS repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_rows))
         - (SELECT count(*) FROM (SELECT DISTINCT node_id, interface_id, sampled_at FROM traffic_rows)) AS tied,
       (SELECT count(*) FILTER (WHERE in_avg_bps IS NULL) + count(*) FILTER (WHERE in_min_bps IS NULL) + count(*) FILTER (WHERE in_max_bps IS NULL) + count(*) FILTER (WHERE in_total_bytes IS NULL) + count(*) FILTER (WHERE in_total_pkts IS NULL) + count(*) FILTER (WHERE in_avg_unicast_pkts IS NULL) + count(*) FILTER (WHERE in_min_unicast_pkts IS NULL) + count(*) FILTER (WHERE in_max_unicast_pkts IS NULL) + count(*) FILTER (WHERE in_avg_multicast_pkts IS NULL) + count(*) FILTER (WHERE in_min_multicast_pkts IS NULL) + count(*) FILTER (WHERE in_max_multicast_pkts IS NULL) + count(*) FILTER (WHERE out_avg_bps IS NULL) + count(*) FILTER (WHERE out_min_bps IS NULL) + count(*) FILTER (WHERE out_max_bps IS NULL) + count(*) FILTER (WHERE out_total_bytes IS NULL) + count(*) FILTER (WHERE out_total_pkts IS NULL) + count(*) FILTER (WHERE out_avg_unicast_pkts IS NULL) + count(*) FILTER (WHERE out_min_unicast_pkts IS NULL) + count(*) FILTER (WHERE out_max_unicast_pkts IS NULL) + count(*) FILTER (WHERE out_avg_multicast_pkts IS NULL) + count(*) FILTER (WHERE out_min_multicast_pkts IS NULL) + count(*) FILTER (WHERE out_max_multicast_pkts IS NULL) + count(*) FILTER (WHERE weight IS NULL) FROM traffic_rows) AS null_cells,
       (SELECT count(*) FILTER (WHERE isnan(in_avg_bps)) + count(*) FILTER (WHERE isnan(in_min_bps)) + count(*) FILTER (WHERE isnan(in_max_bps)) + count(*) FILTER (WHERE isnan(in_total_bytes)) + count(*) FILTER (WHERE isnan(in_total_pkts)) + count(*) FILTER (WHERE isnan(in_avg_unicast_pkts)) + count(*) FILTER (WHERE isnan(in_min_unicast_pkts)) + count(*) FILTER (WHERE isnan(in_max_unicast_pkts)) + count(*) FILTER (WHERE isnan(in_avg_multicast_pkts)) + count(*) FILTER (WHERE isnan(in_min_multicast_pkts)) + count(*) FILTER (WHERE isnan(in_max_multicast_pkts)) + count(*) FILTER (WHERE isnan(out_avg_bps)) + count(*) FILTER (WHERE isnan(out_min_bps)) + count(*) FILTER (WHERE isnan(out_max_bps)) + count(*) FILTER (WHERE isnan(out_total_bytes)) + count(*) FILTER (WHERE isnan(out_total_pkts)) + count(*) FILTER (WHERE isnan(out_avg_unicast_pkts)) + count(*) FILTER (WHERE isnan(out_min_unicast_pkts)) + count(*) FILTER (WHERE isnan(out_max_unicast_pkts)) + count(*) FILTER (WHERE isnan(out_avg_multicast_pkts)) + count(*) FILTER (WHERE isnan(out_min_multicast_pkts)) + count(*) FILTER (WHERE isnan(out_max_multicast_pkts)) + count(*) FILTER (WHERE isnan(weight)) FROM traffic_rows) AS nan_cells,
       (SELECT count(*) FROM traffic_rows WHERE sampled_at < TIMESTAMP '$span_start' OR sampled_at > TIMESTAMP '$span_end') AS off_span,
       (SELECT count(*) FROM traffic_rows WHERE interface_id NOT IN (SELECT interface_id FROM iface_catalog)) AS unknown_entity
UNION ALL
SELECT 'errors' AS feed,
       (SELECT count(*) FROM errors_rows) AS rows,
       (SELECT count(*) FROM errors_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM errors_rows)) AS repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM errors_rows))
         - (SELECT count(*) FROM (SELECT DISTINCT node_id, interface_id, sampled_at FROM errors_rows)) AS tied,
       (SELECT count(*) FILTER (WHERE in_discards IS NULL) + count(*) FILTER (WHERE in_errors IS NULL) + count(*) FILTER (WHERE out_discards IS NULL) + count(*) FILTER (WHERE out_errors IS NULL) + count(*) FILTER (WHERE late_collisions IS NULL) + count(*) FILTER (WHERE crc_align_errors IS NULL) + count(*) FILTER (WHERE weight IS NULL) FROM errors_rows) AS null_cells,
       (SELECT count(*) FILTER (WHERE isnan(in_discards)) + count(*) FILTER (WHERE isnan(in_errors)) + count(*) FILTER (WHERE isnan(out_discards)) + count(*) FILTER (WHERE isnan(out_errors)) + count(*) FILTER (WHERE isnan(late_collisions)) + count(*) FILTER (WHERE isnan(crc_align_errors)) + count(*) FILTER (WHERE isnan(weight)) FROM errors_rows) AS nan_cells,
       (SELECT count(*) FROM errors_rows WHERE sampled_at < TIMESTAMP '$span_start' OR sampled_at > TIMESTAMP '$span_end') AS off_span,
       (SELECT count(*) FROM errors_rows WHERE interface_id NOT IN (SELECT interface_id FROM iface_catalog)) AS unknown_entity
