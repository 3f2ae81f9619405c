-- Peak of max(in, out) rate over configured speed per interface and local hour.
WITH tr AS (
    SELECT interface_id, in_max_bps, out_max_bps, CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at FROM traffic_samples
)
SELECT t.interface_id, date_trunc('hour', t.sampled_at) AS hour,
       max(greatest(CASE WHEN isnan(t.in_max_bps) THEN NULL ELSE t.in_max_bps END,
                    CASE WHEN isnan(t.out_max_bps) THEN NULL ELSE t.out_max_bps END) / i.speed_bps) AS peak_utilization
FROM tr t JOIN iface_catalog i ON t.interface_id = i.interface_id AND i.speed_bps > 0
WHERE t.sampled_at >= TIMESTAMP '$span_start' AND t.sampled_at <= TIMESTAMP '$span_end'
GROUP BY 1, 2
