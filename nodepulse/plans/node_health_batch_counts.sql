-- Counters of one node health run.
WITH batch AS ($node_health), changes AS ($status_changes)
SELECT count(*) FILTER (WHERE NOT is_filled) AS extracted,
       count(*) FILTER (WHERE is_filled) AS missing,
       count(*) AS total,
       (SELECT count(*) FROM changes) AS changed
FROM batch
