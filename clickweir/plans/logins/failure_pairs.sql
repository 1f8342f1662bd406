-- uses: sign_ins
SELECT one.user_id, one.seq AS first_seq, two.seq AS second_seq, one.ts AS first_ts,
       two.ts AS second_ts, one.ip AS first_ip, two.ip AS second_ip
FROM sign_ins one
JOIN sign_ins two ON two.user_id = one.user_id AND two.attempt_no = one.attempt_no + 1
WHERE one.failed AND two.failed AND two.ts < one.ts + INTERVAL 2 SECOND
