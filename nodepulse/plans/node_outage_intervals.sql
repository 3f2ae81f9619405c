-- Maximal runs of consecutive response times where every row has 100% loss.
WITH t AS (
    SELECT node_id, sampled_at,
           bool_and(COALESCE(percent_loss = 100 AND NOT isnan(percent_loss), false)) AS is_full
    FROM (SELECT DISTINCT * FROM response_samples
          WHERE sampled_at >= TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end')
    GROUP BY 1, 2
), g AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY sampled_at)
            - row_number() OVER (PARTITION BY node_id, is_full ORDER BY sampled_at) AS grp
    FROM t
)
SELECT node_id, min(sampled_at) AS started_at, max(sampled_at) AS ended_at, count(*) AS polls
FROM g WHERE is_full GROUP BY node_id, grp
