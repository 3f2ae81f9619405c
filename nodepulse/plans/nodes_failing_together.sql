-- Compares every outage with every other one.
WITH o AS ($outages),
n AS (SELECT node_id, count(*) AS failures FROM o GROUP BY 1),
p AS (
    SELECT a.node_id AS node_a, b.node_id AS node_b,
           least(count(DISTINCT a.started_at), count(DISTINCT b.started_at)) AS together
    FROM o a JOIN o b ON a.node_id < b.node_id
     AND b.started_at BETWEEN a.started_at - INTERVAL 300 SECOND AND a.started_at + INTERVAL 300 SECOND
    GROUP BY 1, 2
)
SELECT node_a, node_b, x.failures AS failures_a, y.failures AS failures_b, together,
       together / (x.failures + y.failures - together) AS overlap
FROM p JOIN n x ON x.node_id = node_a JOIN n y ON y.node_id = node_b WHERE together >= 2
