-- Rows in each audit copy after one run of every snapshot job: the batch sizes.
WITH nh AS ($node_health),
cpu AS (SELECT count(*) AS n FROM ($cpu_snapshot)),
tr AS (SELECT count(*) AS n FROM ($traffic_snapshot)),
er AS (SELECT count(*) AS n FROM ($error_snapshot))
SELECT 'node_health' AS target, (SELECT count(*) FROM nh) AS rows
UNION ALL SELECT 'cpu', (SELECT n FROM cpu)
UNION ALL SELECT 'traffic', (SELECT n FROM tr)
UNION ALL SELECT 'errors', (SELECT n FROM er)
