-- Status rows within the time to live of the run time, or with no time.
SELECT * FROM status_log
WHERE changed_at IS NULL OR changed_at >= TIMESTAMP '$as_of' - INTERVAL ($ttl) SECOND
