-- The typed table landed from CSV: every data line that parses.
WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM visit_lines
),
classified AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN t = 'transaction_id,site_id,user_id,vehicle_id,payment_status,entry_time,exit_time,price' THEN 'header'
                 ELSE 'data' END AS kind,
         string_split(t, ',') AS f
  FROM cleaned
),
fields AS (
  SELECT file_name, line_no, line, kind, len(f) AS n,
         NULLIF(regexp_replace(f[1], '^"(.*)"$', '\1'), '') AS r1,
         NULLIF(regexp_replace(f[2], '^"(.*)"$', '\1'), '') AS r2,
         NULLIF(regexp_replace(f[3], '^"(.*)"$', '\1'), '') AS r3,
         NULLIF(regexp_replace(f[4], '^"(.*)"$', '\1'), '') AS r4,
         NULLIF(regexp_replace(f[5], '^"(.*)"$', '\1'), '') AS r5,
         NULLIF(regexp_replace(f[6], '^"(.*)"$', '\1'), '') AS r6,
         NULLIF(regexp_replace(f[7], '^"(.*)"$', '\1'), '') AS r7,
         NULLIF(regexp_replace(f[8], '^"(.*)"$', '\1'), '') AS r8
  FROM classified
),
valued AS (
  SELECT *,
    CASE WHEN regexp_full_match(r1, '-?[0-9]+') THEN TRY_CAST(r1 AS BIGINT) END AS v1,
    CASE WHEN regexp_full_match(r2, '-?[0-9]+') THEN TRY_CAST(r2 AS BIGINT) END AS v2,
    CASE WHEN regexp_full_match(r3, '-?[0-9]+') THEN TRY_CAST(r3 AS BIGINT) END AS v3,
    CASE WHEN regexp_full_match(r4, '-?[0-9]+') THEN TRY_CAST(r4 AS BIGINT) END AS v4,
    r5 AS v5,
    CASE WHEN regexp_full_match(r6, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])') THEN TRY_CAST(r6 AS TIMESTAMPTZ) END AS v6,
    CASE WHEN regexp_full_match(r6, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])')
         THEN TRY_CAST(regexp_extract(r6, '^(.*?)(Z|[+-][0-9]{2}:[0-9]{2})$', 1) AS TIMESTAMP) END AS local6,
    CASE WHEN regexp_extract(r6, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) = 'Z' THEN 0
         ELSE (CASE WHEN substr(regexp_extract(r6, '([+-][0-9]{2}:[0-9]{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
              * (TRY_CAST(substr(regexp_extract(r6, '([+-][0-9]{2}:[0-9]{2})$', 1), 2, 2) AS INTEGER) * 60
                 + TRY_CAST(substr(regexp_extract(r6, '([+-][0-9]{2}:[0-9]{2})$', 1), 5, 2) AS INTEGER)) END AS offset6,
    CASE WHEN regexp_full_match(r7, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])') THEN TRY_CAST(r7 AS TIMESTAMPTZ) END AS v7,
    CASE WHEN regexp_full_match(r8, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r8 AS DECIMAL(18,2)) END AS v8
  FROM fields
),
checked AS (
  SELECT *,
    CASE WHEN kind <> 'data' THEN NULL
         WHEN n <> 8 THEN 'field_count'
         WHEN r1 IS NOT NULL AND v1 IS NULL THEN 'transaction_id'
         WHEN r2 IS NOT NULL AND v2 IS NULL THEN 'site_id'
         WHEN r3 IS NOT NULL AND v3 IS NULL THEN 'user_id'
         WHEN r4 IS NOT NULL AND v4 IS NULL THEN 'vehicle_id'
         WHEN r6 IS NOT NULL AND (v6 IS NULL OR local6 IS NULL) THEN 'entry_time'
         WHEN r7 IS NOT NULL AND v7 IS NULL THEN 'exit_time'
         WHEN r8 IS NOT NULL AND v8 IS NULL THEN 'price'
    END AS reason
  FROM valued
),
parsed AS (
  SELECT file_name, line_no, line, kind, reason,
         v1 AS transaction_id, v2 AS site_id, v3 AS user_id, v4 AS vehicle_id, v5 AS payment_status,
         v6 AS entry_time, v7 AS exit_time, v8 AS price, local6 AS entry_local, offset6 AS offset_min,
         kind = 'data' AND reason IS NOT NULL AS malformed
  FROM checked
)
SELECT file_name, line_no, transaction_id, site_id, user_id, vehicle_id, payment_status,
       entry_time, exit_time, price, entry_local
FROM parsed WHERE kind = 'data' AND NOT malformed
