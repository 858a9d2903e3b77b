-- Notes with invisible and plain spaces trimmed and space runs collapsed.
SELECT salesorder_id,
       regexp_replace(trim(note, ' ' || chr(8203) || chr(8204) || chr(8205) || chr(160)),
                      '[ \t\n\r\x0B\f\x{200B}\x{200C}\x{200D}\x{00A0}]+', ' ', 'g') AS note
FROM salesorder_header WHERE note IS NOT NULL
