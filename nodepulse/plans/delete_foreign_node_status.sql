-- Status rows of nodes not known to belong to another tenant.
SELECT s.* FROM status_log s
WHERE s.node_id NOT IN (SELECT node_id FROM node_props WHERE tenant IS NOT NULL AND tenant <> '$tenant')
