-- Every web log line with its typed fields and, if it is malformed, the reason.
WITH split AS (
    SELECT *, [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR part IN string_split(regexp_replace(line, '[\x00-\x20]+$', ''), ' ')] AS fields
    FROM access_lines
), timed AS (
    SELECT *, try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S') AS written,
           if(regexp_full_match(fields[5], '[+-][0-9]{2}[0-5][0-9]'), fields[5]::INT, NULL) AS hhmm
    FROM split
)
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at, line,
       fields[1] AS ip, fields[2] AS user_id,
       CASE WHEN strftime(written, '%d/%m/%Y:%H:%M:%S') = fields[4]
             AND year(written) BETWEEN 1970 AND 2099 THEN written END AS ts,
       if(abs(hhmm) <= 1800, ts - to_minutes(hhmm // 100 * 60 + hhmm % 100), NULL) AS zoned_ts,
       fields[if(len(fields) >= 8, 7, 6)] AS method, fields[if(len(fields) >= 8, 8, 7)] AS url,
       CASE WHEN line IS NULL OR regexp_full_match(line, '[\x00-\x20]*') THEN 'empty'
            WHEN len(fields) < 7 THEN 'too_few_fields'
            WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM timed
