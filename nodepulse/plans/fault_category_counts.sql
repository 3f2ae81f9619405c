-- Tenant incidents per exact fault category (NULL left out).
SELECT fault_category, count(*) AS tickets
FROM help_desk
WHERE organization IN ($orgs) AND fault_category IS NOT NULL
GROUP BY fault_category
