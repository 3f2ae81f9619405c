-- Resolution time of distinct tenant incidents per fault type code.
SELECT fault_type_id, count(*) AS tickets, count(closed_date) AS closed,
       avg(hours) FILTER (WHERE closed_date IS NOT NULL) AS avg_hours,
       max(hours) FILTER (WHERE closed_date IS NOT NULL) AS max_hours
FROM (
    SELECT closed_date,
           CASE fault_category WHEN 'Servicios' THEN 1 WHEN 'Física' THEN 2 WHEN 'Lógica' THEN 3 WHEN 'Revision' THEN 4 ELSE 5 END AS fault_type_id,
           CASE WHEN closed_date - submit_date > 0 THEN (closed_date - submit_date) / 3600.0 ELSE 0.0 END AS hours
    FROM (SELECT DISTINCT * FROM help_desk WHERE organization IN ($orgs))
)
GROUP BY fault_type_id
