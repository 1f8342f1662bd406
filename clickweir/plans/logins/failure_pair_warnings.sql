-- uses: failure_pairs
SELECT user_id, first_seq, first_ts, second_ts,
       format('第一次失败时间：{}，第二次失败时间：{}', floor(epoch_us(first_ts) * 0.001)::BIGINT,
              floor(epoch_us(second_ts) * 0.001)::BIGINT) AS msg
FROM failure_pairs
