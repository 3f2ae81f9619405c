-- Distinct incidents per organisation and local submit hour, and how many are open.
SELECT organization, date_trunc('hour', (to_timestamp(submit_date) AT TIME ZONE 'UTC') - INTERVAL 6 HOUR) AS hour,
       count(*) AS submitted, count(*) FILTER (WHERE closed_date IS NULL) AS open
FROM (SELECT DISTINCT * FROM help_desk)
GROUP BY 1, 2
