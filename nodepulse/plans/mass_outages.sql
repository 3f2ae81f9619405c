-- Looks up every node's status at every moment at which any status changes.
WITH nodes AS (SELECT DISTINCT node_id FROM node_props WHERE tenant = '$tenant'),
log AS (
    SELECT node_id, changed_at, max(COALESCE(status, 0)) AS status
    FROM status_log SEMI JOIN nodes USING (node_id)
    WHERE changed_at < TIMESTAMP '$span_end' GROUP BY 1, 2
), moments AS (
    SELECT DISTINCT greatest(changed_at, TIMESTAMP '2026-03-01 00:00:00') AS moment FROM log
), states AS (
    SELECT moment, node_id, arg_max(status, changed_at) AS status
    FROM moments JOIN log ON changed_at <= moment GROUP BY 1, 2
), counts AS (
    SELECT moment, count(*) FILTER (status = 0) AS down,
           lead(moment, 1, TIMESTAMP '$span_end') OVER (ORDER BY moment) AS next_at
    FROM states GROUP BY moment
), marked AS (
    SELECT *, down * 100 >= 15 * (SELECT count(*) FROM nodes) AS mass FROM counts
), numbered AS (
    SELECT *, count(*) FILTER (NOT mass) OVER (ORDER BY moment) AS part FROM marked
), found AS (
    SELECT part, min(moment) AS started_at, max(next_at) AS ended_at, max(down) AS peak_nodes
    FROM numbered WHERE mass GROUP BY part
)
SELECT started_at, ended_at, peak_nodes,
       (SELECT count(DISTINCT node_id) FROM states
        WHERE states.status = 0 AND moment >= started_at AND moment < ended_at) AS nodes,
       (SELECT count(DISTINCT incident_number) FROM help_desk
        WHERE organization IN ($orgs) AND make_timestamp(submit_date * 1000000) - INTERVAL 6 HOUR >= started_at
          AND make_timestamp(submit_date * 1000000) - INTERVAL 6 HOUR < ended_at) AS tickets
FROM found
