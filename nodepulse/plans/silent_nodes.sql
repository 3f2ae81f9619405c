-- Catalogued nodes without a response sample in the look-back, with their newest time.
SELECT n.node_id,
       (SELECT max(sampled_at) FROM response_samples r WHERE r.node_id = n.node_id AND r.sampled_at <= TIMESTAMP '$as_of') AS last_sampled_at
FROM (SELECT DISTINCT node_id FROM node_catalog) n
WHERE n.node_id NOT IN (
    SELECT node_id FROM response_samples
    WHERE sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND AND sampled_at <= TIMESTAMP '$as_of'
)
