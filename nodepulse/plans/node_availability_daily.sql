-- Samples, mean availability and full-loss share per node and local day.
SELECT node_id, CAST(sampled_at AS DATE) AS day, count(*) AS samples,
       avg(CASE WHEN isnan(availability) THEN NULL ELSE availability END) AS avg_availability,
       count(*) FILTER (WHERE percent_loss = 100 AND NOT isnan(percent_loss))::DOUBLE
         / NULLIF(count(CASE WHEN isnan(percent_loss) THEN NULL ELSE percent_loss END), 0) AS full_loss_share
FROM response_samples
WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end'
GROUP BY 1, 2
