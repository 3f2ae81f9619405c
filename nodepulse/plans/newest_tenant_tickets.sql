-- The five most recently submitted tenant incidents (ties by incident number).
SELECT incident_number, submit_date, organization, status
FROM help_desk
WHERE organization IN ($orgs)
ORDER BY submit_date DESC, incident_number
LIMIT 5
