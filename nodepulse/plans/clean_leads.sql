-- Leads with blank text as NULL and the digit-text columns as longs (0 for missing).
WITH b AS (
    SELECT id,
           CASE WHEN regexp_full_match(full_name, '[\s\x{85}\x{0B}\p{Z}]*') THEN NULL ELSE full_name END AS full_name,
           CASE WHEN regexp_full_match(email, '[\s\x{85}\x{0B}\p{Z}]*') THEN NULL ELSE email END AS email,
           CASE WHEN regexp_full_match(address, '[\s\x{85}\x{0B}\p{Z}]*') THEN NULL ELSE address END AS address,
           CASE WHEN regexp_full_match(comments, '[\s\x{85}\x{0B}\p{Z}]*') THEN NULL ELSE comments END AS comments,
           status, celular_contacto, num_alt_contacto, cp, telefono_entrega_sim_1, telefono_entrega_sim_2,
           portabilidad_dn_actual, portabilidad_dn_temporal, portabilidad_nip_portabilidad, num_nomina,
           created_at
    FROM leads
)
SELECT id, full_name, email, address, comments,
       COALESCE(CAST(NULLIF(regexp_replace(status, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS status,
       COALESCE(CAST(NULLIF(regexp_replace(celular_contacto, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS celular_contacto,
       COALESCE(CAST(NULLIF(regexp_replace(num_alt_contacto, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS num_alt_contacto,
       COALESCE(CAST(NULLIF(regexp_replace(cp, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS cp,
       COALESCE(CAST(NULLIF(regexp_replace(telefono_entrega_sim_1, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS telefono_entrega_sim_1,
       COALESCE(CAST(NULLIF(regexp_replace(telefono_entrega_sim_2, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS telefono_entrega_sim_2,
       COALESCE(CAST(NULLIF(regexp_replace(portabilidad_dn_actual, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS portabilidad_dn_actual,
       COALESCE(CAST(NULLIF(regexp_replace(portabilidad_dn_temporal, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS portabilidad_dn_temporal,
       COALESCE(CAST(NULLIF(regexp_replace(portabilidad_nip_portabilidad, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS portabilidad_nip_portabilidad,
       COALESCE(CAST(NULLIF(regexp_replace(num_nomina, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$$', '', 'g'), '') AS BIGINT), 0) AS num_nomina,
       created_at
FROM b
