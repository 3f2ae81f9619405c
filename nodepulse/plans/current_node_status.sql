-- One status row per node: a NULL-time row first, else the newest; ties take the largest status.
SELECT node_id, status, changed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY node_id ORDER BY changed_at DESC NULLS FIRST, status DESC NULLS LAST
    ) AS rn
    FROM status_log
) WHERE rn = 1
