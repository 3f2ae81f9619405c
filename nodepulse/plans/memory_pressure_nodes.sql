-- Runs of at least three consecutive CPU times with memory use at or above 90%.
WITH t AS (
    SELECT node_id, sampled_at,
           max(CASE WHEN isnan(percent_memory_used) THEN NULL ELSE percent_memory_used END) AS value
    FROM (SELECT DISTINCT * FROM cpu_samples
          WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end')
    GROUP BY 1, 2
), f AS (SELECT *, COALESCE(value >= 90, false) AS high FROM t),
g AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY sampled_at)
            - row_number() OVER (PARTITION BY node_id, high ORDER BY sampled_at) AS grp
    FROM f
)
SELECT node_id, min(sampled_at) AS started_at, max(sampled_at) AS ended_at, count(*) AS polls, max(value) AS peak
FROM g WHERE high GROUP BY node_id, grp HAVING count(*) >= 3
