-- uses: export_fields
WITH checked AS (
    SELECT files.file_id, file_name,
        list_filter(
            ['Mã chấm công', 'Phòng ban', 'Khẩu phần ăn', 'Khẩu phần ăn bồi dưỡng', 'Ca ăn', 'Thành tiền',
                'Tổng tích lũy', 'Thời gian ăn', 'Trạng thái', 'Lý do'],
            lambda header: NOT coalesce(list_contains(fields, header), false)
        ) AS missing_headers
    FROM checkin_exports AS files
    LEFT JOIN export_fields ON export_fields.file_id = files.file_id AND record_no = 0
)
SELECT *, len(missing_headers) = 0 AS accepted FROM checked
