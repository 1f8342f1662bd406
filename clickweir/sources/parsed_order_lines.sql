-- Every order file line with its typed fields and, if it is malformed, the reason.
WITH split AS (
    SELECT *, [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR part IN string_split(line, ',')] AS fields
    FROM order_file_lines
), numbered AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
               FOR field IN fields] AS numbers
    FROM split
)
SELECT seq, file_name, line, numbers[1] AS order_id, fields[2] AS event_type, fields[3] AS tx_id,
       if(numbers[4] BETWEEN 0 AND 4102444799, make_timestamp(numbers[4] * 1000000), NULL) AS ts,
       CASE WHEN line IS NULL OR regexp_full_match(line, '[\x00-\x20]*') THEN 'empty'
            WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN order_id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM numbered
