-- uses: export_fields, export_header_check
SELECT file_id, record_no,
    fields[list_position(headers, 'Mã chấm công')] AS employee_id,
    fields[list_position(headers, 'Phòng ban')] AS department,
    fields[list_position(headers, 'Khẩu phần ăn')] AS meal_type_raw,
    fields[list_position(headers, 'Khẩu phần ăn bồi dưỡng')] AS bonus_meal_raw,
    fields[list_position(headers, 'Ca ăn')] AS shift_raw,
    fields[list_position(headers, 'Thành tiền')] AS amount,
    fields[list_position(headers, 'Tổng tích lũy')] AS cumulative_raw,
    fields[list_position(headers, 'Thời gian ăn')] AS checkin_time,
    fields[list_position(headers, 'Trạng thái')] AS status,
    fields[list_position(headers, 'Lý do')] AS reason
FROM export_fields
JOIN (SELECT file_id, fields AS headers FROM export_fields WHERE record_no = 0) USING (file_id)
JOIN export_header_check USING (file_id)
WHERE accepted AND record_no > 0
