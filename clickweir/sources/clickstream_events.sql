-- uses: parsed_clickstream
SELECT seq, user_id, item_id, category_id, behavior, ts FROM parsed_clickstream WHERE reason IS NULL
