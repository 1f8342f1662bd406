-- Every clickstream line with its typed fields and, if it is malformed, the reason.
WITH split AS (
    SELECT *, [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR part IN string_split(line, ',')] AS fields
    FROM behavior_lines
), numbered AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
               FOR field IN fields] AS numbers
    FROM split
)
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, line,
       numbers[1] AS user_id, numbers[2] AS item_id, try_cast(numbers[3] AS INTEGER) AS category_id,
       fields[4] AS behavior,
       if(numbers[5] BETWEEN 0 AND 4102444799, make_timestamp(numbers[5] * 1000000), NULL) AS ts,
       CASE WHEN line IS NULL OR regexp_full_match(line, '[\x00-\x20]*') THEN 'empty'
            WHEN len(fields) < 5 THEN 'too_few_fields'
            WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM numbered
