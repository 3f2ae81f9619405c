-- Every response row at its node's newest time at or before the cut-off.
WITH r AS (SELECT * FROM response_samples WHERE sampled_at <= TIMESTAMP '$as_of')
SELECT r.* FROM r
JOIN (SELECT node_id, max(sampled_at) AS newest FROM r GROUP BY node_id) m
  ON r.node_id = m.node_id AND r.sampled_at = m.newest
