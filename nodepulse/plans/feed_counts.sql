-- Rows each extraction yields at one run time, before gap filling.
WITH resp AS (
    SELECT * FROM response_samples
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND AND sampled_at <= TIMESTAMP '$as_of'
), resp_latest AS (
    SELECT r.* FROM resp r
    JOIN (SELECT node_id, max(sampled_at) AS newest FROM resp GROUP BY node_id) m
      ON r.node_id = m.node_id AND r.sampled_at = m.newest
), pairs AS (
    SELECT l.node_id FROM resp_latest l
    JOIN cpu_samples c ON c.node_id = l.node_id
     AND c.sampled_at BETWEEN l.sampled_at - INTERVAL ($before) SECOND AND l.sampled_at + INTERVAL ($after) SECOND
     AND c.sampled_at <= TIMESTAMP '$as_of'
), cpu AS (
    SELECT * FROM cpu_samples
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND AND sampled_at <= TIMESTAMP '$as_of'
), cpu_latest AS (
    SELECT c.* FROM cpu c
    JOIN (SELECT node_id, max(sampled_at) AS newest FROM cpu GROUP BY node_id) m
      ON c.node_id = m.node_id AND c.sampled_at = m.newest
), tr AS (
    SELECT node_id, interface_id, CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS sampled_at
    FROM traffic_samples
), tr_counted AS (
    SELECT * FROM tr
    WHERE node_id IN (SELECT node_id FROM node_props WHERE tenant = '$tenant')
      AND sampled_at > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND AND sampled_at <= TIMESTAMP '$as_of'
), tr_latest AS (
    SELECT t.* FROM tr_counted t
    JOIN (SELECT node_id, interface_id, max(sampled_at) AS newest FROM tr_counted GROUP BY node_id, interface_id) m
      ON t.node_id = m.node_id AND t.interface_id = m.interface_id AND t.sampled_at = m.newest
)
SELECT 'traffic' AS feed, (SELECT count(*) FROM tr_latest) AS rows
UNION ALL SELECT 'response_cpu', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'cpu', (SELECT count(*) FROM cpu_latest)
