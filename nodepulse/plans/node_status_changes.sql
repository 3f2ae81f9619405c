-- Status rows to log at a run: each distinct (node, truncated availability) of
-- the node health batch whose node has no visible log row or another last
-- status (a logged NULL counts as 0; ties take the largest status).
WITH batch AS ($node_health),
new_status AS (
    SELECT DISTINCT node_id,
           COALESCE(CASE WHEN isnan(availability) THEN NULL ELSE CAST(trunc(availability) AS BIGINT) END, 0) AS status
    FROM batch
),
log AS (SELECT * FROM status_log WHERE changed_at IS NULL OR changed_at <= TIMESTAMP '$as_of'),
last AS (
    SELECT node_id, COALESCE(status, 0) AS last_status FROM (
        SELECT *, row_number() OVER (
            PARTITION BY node_id ORDER BY changed_at DESC NULLS FIRST, status DESC NULLS LAST
        ) AS rn
        FROM log
    ) WHERE rn = 1
)
SELECT n.node_id, n.status, TIMESTAMP '$as_of' AS changed_at
FROM new_status n LEFT JOIN last l ON n.node_id = l.node_id
WHERE l.node_id IS NULL OR n.status <> l.last_status
