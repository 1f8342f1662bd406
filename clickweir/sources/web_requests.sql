-- uses: parsed_web_log
SELECT seq, ip, user_id, ts, zoned_ts, method, url FROM parsed_web_log WHERE reason IS NULL
