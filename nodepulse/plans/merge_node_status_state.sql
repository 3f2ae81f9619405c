-- Current status per node upserted with a run's changes (largest status wins).
WITH state AS ($current_status),
changes AS ($status_changes),
winners AS (SELECT node_id, max(status) AS status FROM changes GROUP BY node_id)
SELECT COALESCE(s.node_id, w.node_id) AS node_id,
       CASE WHEN w.node_id IS NOT NULL THEN w.status ELSE s.status END AS status,
       CASE WHEN w.node_id IS NOT NULL THEN TIMESTAMP '$as_of' ELSE s.changed_at END AS changed_at
FROM state s FULL OUTER JOIN winners w ON s.node_id = w.node_id
