-- Every catalogued node and slot, with the samples that fall in the slot.
WITH slots AS (
    SELECT unnest(range(TIMESTAMP '$span_start', TIMESTAMP '$span_end', INTERVAL 300 SECOND)) AS slot
), grid AS (
    SELECT node_id, slot FROM (SELECT DISTINCT node_id FROM node_catalog), slots
), r AS (
    SELECT node_id, time_bucket(INTERVAL 300 SECOND, sampled_at) AS slot,
           avg(avg_response_time) FILTER (NOT isnan(avg_response_time)) AS avg_response_time,
           avg(percent_loss) FILTER (NOT isnan(percent_loss)) AS percent_loss,
           avg(availability) FILTER (NOT isnan(availability)) AS availability
    FROM (SELECT DISTINCT * FROM response_samples) GROUP BY 1, 2
), c AS (
    SELECT node_id, time_bucket(INTERVAL 300 SECOND, sampled_at) AS slot,
           avg(avg_load) FILTER (NOT isnan(avg_load)) AS avg_load,
           avg(percent_memory_used) FILTER (NOT isnan(percent_memory_used)) AS percent_memory_used
    FROM (SELECT DISTINCT * FROM cpu_samples) GROUP BY 1, 2
), b AS (
    SELECT node_id, time_bucket(INTERVAL 300 SECOND, (sampled_at_utc AT TIME ZONE 'UTC') - INTERVAL 6 HOUR) AS slot,
           sum(in_total_bytes) FILTER (NOT isnan(in_total_bytes)) AS in_bytes,
           sum(out_total_bytes) FILTER (NOT isnan(out_total_bytes)) AS out_bytes
    FROM (SELECT DISTINCT * FROM traffic_samples) GROUP BY 1, 2
), counters AS (
    SELECT node_id, sampled_at, unnest([in_errors, out_errors, crc_align_errors]) AS value
    FROM (SELECT DISTINCT * FROM error_samples)
), e AS (
    SELECT node_id, time_bucket(INTERVAL 300 SECOND, sampled_at) AS slot, sum(value) FILTER (NOT isnan(value)) AS errors
    FROM counters GROUP BY 1, 2
)
SELECT node_id, slot, avg_response_time, percent_loss, availability, avg_load, percent_memory_used, in_bytes, out_bytes, errors,
       (SELECT max(sampled_at) FROM response_samples s
        WHERE s.node_id = grid.node_id AND s.sampled_at >= TIMESTAMP '$span_start'
          AND s.sampled_at < grid.slot + INTERVAL 300 SECOND) AS last_response_at
FROM grid LEFT JOIN r USING (node_id, slot) LEFT JOIN c USING (node_id, slot)
LEFT JOIN b USING (node_id, slot) LEFT JOIN e USING (node_id, slot)
