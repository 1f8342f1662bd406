-- uses: numbered_clicks
SELECT user_id, ad_id, ts, seq, '点击超过每日上限100' AS msg FROM numbered_clicks WHERE click_no = 101
