-- Finds the rows that each run loads, run by run.
WITH own AS (SELECT DISTINCT node_id FROM node_props WHERE tenant = '$tenant'),
samples AS (
    SELECT 'response' AS feed, node_id, 0 AS interface_id, sampled_at FROM response_samples
    UNION ALL SELECT 'cpu', node_id, 0, sampled_at FROM cpu_samples
    UNION ALL SELECT 'traffic', node_id, interface_id, (sampled_at_utc AT TIME ZONE 'UTC') - INTERVAL 6 HOUR FROM traffic_samples
    UNION ALL SELECT 'errors', node_id, interface_id, sampled_at FROM error_samples
), times AS (
    SELECT feed, node_id, interface_id, sampled_at, count(*) AS n FROM samples
    WHERE sampled_at > TIMESTAMP '$span_start' AND sampled_at <= TIMESTAMP '$span_end' GROUP BY ALL
), runs AS (
    SELECT 'response' AS feed, unnest(generate_series(TIMESTAMP '$nh_first', TIMESTAMP '$nh_last', INTERVAL $nh_step SECOND)) AS run
    UNION ALL
    SELECT feed, unnest(generate_series(TIMESTAMP '$if_first', TIMESTAMP '$if_last', INTERVAL $if_step SECOND))
    FROM (VALUES ('cpu'), ('traffic'), ('errors')) v(feed)
), newest AS (
    SELECT run, feed, node_id, interface_id, max(sampled_at) AS sampled_at
    FROM runs JOIN times USING (feed)
    WHERE sampled_at <= run AND sampled_at > run - INTERVAL $lookback SECOND GROUP BY ALL
), paired AS (
    SELECT DISTINCT run, newest.node_id, newest.sampled_at
    FROM newest JOIN cpu_samples c ON c.node_id = newest.node_id AND c.sampled_at <= run
     AND c.sampled_at BETWEEN newest.sampled_at - INTERVAL $before SECOND AND newest.sampled_at + INTERVAL $after SECOND
    WHERE feed = 'response'
), loads AS (
    SELECT feed, newest.node_id, interface_id, newest.sampled_at,
           count(*) FILTER (feed <> 'response' OR paired.run IS NOT NULL) AS loads
    FROM newest LEFT JOIN paired ON paired.run = newest.run AND paired.node_id = newest.node_id
     AND paired.sampled_at = newest.sampled_at AND feed = 'response'
    GROUP BY ALL
), fates AS (
    SELECT feed, date_trunc('hour', sampled_at) AS hour, n, loads,
           node_id IN (SELECT node_id FROM own) AS is_own
    FROM times LEFT JOIN loads USING (feed, node_id, interface_id, sampled_at)
)
SELECT feed, hour, sum(n) AS samples,
       COALESCE(sum(n) FILTER (is_own AND loads = 1), 0) AS loaded_once,
       COALESCE(sum(n) FILTER (is_own AND loads > 1), 0) AS loaded_again,
       COALESCE(sum(n) FILTER (NOT is_own), 0) AS "foreign",
       COALESCE(sum(n) FILTER (is_own AND loads = 0), 0) AS unpaired,
       COALESCE(sum(n) FILTER (is_own AND loads IS NULL), 0) AS overtaken
FROM fates GROUP BY 1, 2
