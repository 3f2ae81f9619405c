-- Reporting sessions: runs of response samples with no gap above the look-back.
WITH r AS (
    SELECT * FROM response_samples
    WHERE sampled_at >= TIMESTAMP '2026-03-01 00:00:00' AND sampled_at <= TIMESTAMP '2026-03-04 00:00:00'
), t AS (
    SELECT node_id, sampled_at,
           CASE WHEN epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER (PARTITION BY node_id ORDER BY sampled_at))
                     <= $lookback * 1000000 THEN 0 ELSE 1 END AS starts
    FROM (SELECT DISTINCT node_id, sampled_at FROM r)
), s AS (
    SELECT node_id, sampled_at, sum(starts) OVER (PARTITION BY node_id ORDER BY sampled_at) AS session FROM t
)
SELECT s.node_id, min(s.sampled_at) AS session_start, max(s.sampled_at) AS session_end, count(*) AS samples,
       avg(CASE WHEN isnan(r.availability) THEN NULL ELSE r.availability END) AS avg_availability
FROM s JOIN r ON r.node_id = s.node_id AND r.sampled_at = s.sampled_at
GROUP BY s.node_id, s.session
