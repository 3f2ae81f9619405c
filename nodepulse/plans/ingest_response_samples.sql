-- The response feed with NaN measures as NULL, every row kept.
SELECT node_id, sampled_at,
       CASE WHEN isnan(min_response_time) THEN NULL ELSE min_response_time END AS min_response_time,
       CASE WHEN isnan(max_response_time) THEN NULL ELSE max_response_time END AS max_response_time,
       CASE WHEN isnan(avg_response_time) THEN NULL ELSE avg_response_time END AS avg_response_time,
       CASE WHEN isnan(percent_loss) THEN NULL ELSE percent_loss END AS percent_loss,
       CASE WHEN isnan(availability) THEN NULL ELSE availability END AS availability,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight
FROM response_samples
