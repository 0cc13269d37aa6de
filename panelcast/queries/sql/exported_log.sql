-- uses: read_checkin_exports
-- The exports' records in the shape of the raw log.
SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_seq, NULL::DATE AS export_date
FROM read_checkin_exports
