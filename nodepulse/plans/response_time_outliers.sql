-- Distinct in-span response rows more than three population deviations above their node's mean.
WITH r AS (
    SELECT node_id, sampled_at, avg_response_time FROM (
        SELECT DISTINCT * FROM response_samples
        WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
    ) WHERE avg_response_time IS NOT NULL AND NOT isnan(avg_response_time)
), s AS (SELECT node_id, avg(avg_response_time) AS m, stddev_pop(avg_response_time) AS sd FROM r GROUP BY 1)
SELECT r.node_id, r.sampled_at, r.avg_response_time, (r.avg_response_time - s.m) / s.sd AS z
FROM r JOIN s USING (node_id)
WHERE s.sd > 0 AND r.avg_response_time > s.m + 3 * s.sd
