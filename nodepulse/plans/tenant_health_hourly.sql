-- Reporting nodes, mean response time and full-loss share per tenant and hour.
SELECT p.tenant, date_trunc('hour', r.sampled_at) AS hour,
       count(DISTINCT r.node_id) AS nodes,
       avg(CASE WHEN isnan(r.avg_response_time) THEN NULL ELSE r.avg_response_time END) AS avg_response_time,
       count(*) FILTER (WHERE r.percent_loss = 100 AND NOT isnan(r.percent_loss))::DOUBLE
         / NULLIF(count(CASE WHEN isnan(r.percent_loss) THEN NULL ELSE r.percent_loss END), 0) AS full_loss_share
FROM response_samples r LEFT JOIN node_props p ON r.node_id = p.node_id
WHERE r.sampled_at >= TIMESTAMP '$span_start' AND r.sampled_at <= TIMESTAMP '$span_end'
GROUP BY 1, 2
