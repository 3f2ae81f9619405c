-- Distinct in-span error rows summed per interface and hour.
WITH s AS (
    SELECT DISTINCT * FROM error_samples
    WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
)
SELECT interface_id, date_trunc('hour', sampled_at) AS hour,
       sum(CASE WHEN isnan(in_discards) THEN NULL ELSE in_discards END) AS in_discards,
       sum(CASE WHEN isnan(in_errors) THEN NULL ELSE in_errors END) AS in_errors,
       sum(CASE WHEN isnan(out_discards) THEN NULL ELSE out_discards END) AS out_discards,
       sum(CASE WHEN isnan(out_errors) THEN NULL ELSE out_errors END) AS out_errors,
       sum(CASE WHEN isnan(late_collisions) THEN NULL ELSE late_collisions END) AS late_collisions,
       sum(CASE WHEN isnan(crc_align_errors) THEN NULL ELSE crc_align_errors END) AS crc_align_errors,
       count(*) AS samples
FROM s GROUP BY 1, 2
