-- Every raw row with its parsed values and the reason, if any, for which it is dropped.
WITH labelled AS (
    SELECT *,
        regexp_replace(regexp_extract(meal_type_raw, '\(([^)]+)\)', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            AS meal_label,
        regexp_replace(regexp_extract(shift_raw, '\(([^)]+)\)', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            AS shift_label,
        CASE WHEN regexp_full_match(employee_id, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(employee_id AS DECIMAL(38, 18)) END AS id_number,
        CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(amount AS DECIMAL(38, 18)) END AS amount_number
    FROM meal_checkins
), parsed AS (
    SELECT *,
        CASE WHEN id_number = floor(id_number) THEN TRY_CAST(id_number AS BIGINT) END AS parsed_id,
        CASE
            WHEN regexp_full_match(checkin_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(checkin_time, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
            WHEN regexp_full_match(checkin_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)? [AP]M')
                THEN try_strptime(checkin_time, ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %I:%M %p'])
        END AS parsed_time,
        CASE meal_label
            WHEN 'Vietnamese Meal' THEN 'viet' WHEN 'Vegetarian Meal' THEN 'chay' WHEN 'Western Meal' THEN 'au'
        END AS meal_type,
        CASE WHEN shift_label IN ('Shift 1', 'Shift 2', 'Office Hour Shift', 'Service Shift')
            THEN shift_label END AS shift,
        CASE WHEN amount_number >= 0 THEN TRY_CAST(amount_number AS DECIMAL(18, 2)) END AS parsed_amount
    FROM labelled
), checked AS (
    SELECT *,
        parsed_amount <> CASE meal_type WHEN 'au' THEN 70000 ELSE 44000 END AS price_mismatch,
        CASE
            WHEN status IS DISTINCT FROM 'Hợp lệ' THEN 'invalid_status'
            WHEN parsed_id IS NULL THEN 'bad_employee_id'
            WHEN parsed_time IS NULL THEN 'bad_timestamp'
            WHEN meal_type IS NULL THEN 'unknown_meal_type'
            WHEN parsed_amount IS NULL THEN 'bad_amount'
        END AS failed_rule
    FROM parsed
)
SELECT *,
    coalesce(failed_rule, CASE WHEN row_number() OVER same_meal > 1 THEN 'duplicate' END) AS drop_reason
FROM checked
WINDOW same_meal AS (PARTITION BY failed_rule, parsed_id, parsed_time, meal_type, shift ORDER BY row_seq)
