-- Catalogued interfaces of catalogued nodes without a traffic sample in the look-back.
SELECT i.interface_id, i.node_id
FROM iface_catalog i
WHERE i.node_id IN (SELECT node_id FROM node_catalog)
  AND i.interface_id NOT IN (
    SELECT interface_id FROM (
        SELECT interface_id, CAST(sampled_at_utc AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 6 HOUR AS l FROM traffic_samples
    ) WHERE l > TIMESTAMP '$as_of' - INTERVAL ($lookback) SECOND AND l <= TIMESTAMP '$as_of'
)
