-- Distinct in-span traffic rows summed per interface and local hour.
WITH tr AS (
    SELECT DISTINCT * EXCLUDE (sampled_at_utc), CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at FROM traffic_samples
), s AS (
    SELECT * FROM tr WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
)
SELECT interface_id, date_trunc('hour', sampled_at) AS hour,
       sum(CASE WHEN isnan(in_total_bytes) THEN NULL ELSE in_total_bytes END) AS in_bytes,
       sum(CASE WHEN isnan(out_total_bytes) THEN NULL ELSE out_total_bytes END) AS out_bytes,
       sum(CASE WHEN isnan(in_total_pkts) THEN NULL ELSE in_total_pkts END) AS in_pkts,
       sum(CASE WHEN isnan(out_total_pkts) THEN NULL ELSE out_total_pkts END) AS out_pkts,
       max(CASE WHEN isnan(in_max_bps) THEN NULL ELSE in_max_bps END) AS peak_in_bps,
       max(CASE WHEN isnan(out_max_bps) THEN NULL ELSE out_max_bps END) AS peak_out_bps,
       count(*) AS samples
FROM s GROUP BY 1, 2
