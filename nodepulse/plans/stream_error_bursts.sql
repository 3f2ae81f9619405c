-- 300 s windows per interface whose input, output and CRC errors reach 1000.
SELECT interface_id, time_bucket(INTERVAL 300 SECOND, sampled_at) AS window_start,
       sum(COALESCE(CASE WHEN isnan(in_errors) THEN NULL ELSE in_errors END, 0)
         + COALESCE(CASE WHEN isnan(out_errors) THEN NULL ELSE out_errors END, 0)
         + COALESCE(CASE WHEN isnan(crc_align_errors) THEN NULL ELSE crc_align_errors END, 0)) AS errors,
       count(*) AS samples
FROM error_samples
WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
GROUP BY 1, 2
HAVING errors >= 1000
