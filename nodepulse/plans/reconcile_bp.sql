-- Review-file rows (NULL cells filled) flagged per matching master customer number.
WITH f AS (
    SELECT COALESCE(bp, 'SIN INFORMACION') AS bp, COALESCE(full_name, 'SIN INFORMACION') AS full_name,
           COALESCE(branch, 'SIN INFORMACION') AS branch, COALESCE(product, 'SIN INFORMACION') AS product,
           COALESCE(amount, 'SIN INFORMACION') AS amount, COALESCE(review_date, 'SIN INFORMACION') AS review_date
    FROM bp_records
)
SELECT f.*, CASE WHEN m.customer_number IS NOT NULL THEN 'SI' END AS revision, m.customer_number
FROM f LEFT JOIN bp_master m ON f.bp = m.customer_number
