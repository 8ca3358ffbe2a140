-- Each header field with its normalised column name.
SELECT file_path, position, text AS header_text,
       regexp_replace(
           regexp_replace(upper(regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '[^A-Z0-9_]+', '_', 'g'),
           '^(\d)', 'C_\1'
       ) AS column_name
FROM file_fields WHERE record = 0
