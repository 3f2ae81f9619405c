-- Pairs every incident with all earlier ones of its site and keeps the one closed last.
WITH coded AS (
    SELECT DISTINCT incident_number, submit_date, closed_date,
           CASE fault_category WHEN 'Servicios' THEN 1 WHEN 'Física' THEN 2 WHEN 'Lógica' THEN 3 WHEN 'Revision' THEN 4 ELSE 5 END AS fault,
           CASE WHEN contains(description, 'CID: ID')
                THEN left(regexp_replace(substr(description, instr(description, 'CID: ID') + 7, 12), '[^0-9]', '', 'g'), 6)
                WHEN contains(description, 'ID')
                THEN left(regexp_replace(substr(description, instr(description, 'ID') + 2, 12), '[^0-9]', '', 'g'), 3)
                ELSE left(regexp_replace(description, '[^0-9]', '', 'g'), 3) END AS site
    FROM help_desk WHERE organization IN ($orgs)
), sites AS (
    SELECT *, COALESCE(TRY_CAST(site AS BIGINT), 0) AS site_id FROM coded
)
SELECT b.incident_number, b.site_id, a.incident_number AS previous_incident,
       (b.submit_date - a.closed_date) / 3600.0 AS hours_since_closed, a.fault = b.fault AS same_fault
FROM sites b JOIN sites a
  ON a.site_id = b.site_id AND a.submit_date < b.submit_date AND b.submit_date - a.closed_date BETWEEN 0 AND 604800
WHERE b.site_id <> 0
QUALIFY row_number() OVER (PARTITION BY b.incident_number ORDER BY a.closed_date DESC, a.submit_date DESC, a.incident_number) = 1
