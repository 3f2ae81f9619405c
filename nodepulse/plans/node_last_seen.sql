-- Newest sample time per node in each feed, up to the cut-off (traffic in local time).
WITH r AS (SELECT node_id, max(sampled_at) AS t FROM response_samples WHERE sampled_at <= TIMESTAMP '$as_of' GROUP BY 1),
c AS (SELECT node_id, max(sampled_at) AS t FROM cpu_samples WHERE sampled_at <= TIMESTAMP '$as_of' GROUP BY 1),
tr AS (
    SELECT node_id, max(l) AS t FROM (
        SELECT node_id, CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS l FROM traffic_samples
    ) WHERE l <= TIMESTAMP '$as_of' GROUP BY 1
),
e AS (SELECT node_id, max(sampled_at) AS t FROM error_samples WHERE sampled_at <= TIMESTAMP '$as_of' GROUP BY 1),
n AS (SELECT node_id FROM r UNION SELECT node_id FROM c UNION SELECT node_id FROM tr UNION SELECT node_id FROM e)
SELECT n.node_id, r.t AS last_response, c.t AS last_cpu, tr.t AS last_traffic, e.t AS last_error
FROM n LEFT JOIN r USING (node_id) LEFT JOIN c USING (node_id) LEFT JOIN tr USING (node_id) LEFT JOIN e USING (node_id)
