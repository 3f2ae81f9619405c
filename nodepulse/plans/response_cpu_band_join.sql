-- All response/CPU pairs of a node taken within the band, over the whole history.
SELECT r.node_id, r.sampled_at, c.sampled_at AS cpu_sampled_at,
       r.avg_response_time, r.availability, c.avg_load, c.percent_memory_used
FROM response_samples r
JOIN cpu_samples c
  ON c.node_id = r.node_id
 AND c.sampled_at BETWEEN r.sampled_at - INTERVAL ($before) SECOND AND r.sampled_at + INTERVAL ($after) SECOND
