-- Ten interfaces with the most bytes per local day (ties by smaller id).
WITH tr AS (
    SELECT DISTINCT * EXCLUDE (sampled_at_utc), CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at FROM traffic_samples
), per AS (
    SELECT CAST(sampled_at AS DATE) AS day, interface_id,
           sum(COALESCE(CASE WHEN isnan(in_total_bytes) THEN NULL ELSE in_total_bytes END, 0)
             + COALESCE(CASE WHEN isnan(out_total_bytes) THEN NULL ELSE out_total_bytes END, 0)) AS bytes
    FROM tr WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
    GROUP BY 1, 2
)
SELECT day, CAST(talker_rank AS INTEGER) AS talker_rank, interface_id, bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY bytes DESC, interface_id) AS talker_rank FROM per
) WHERE talker_rank <= 10
