-- uses: hot_items_in_topic
SELECT window_end,
       concat_ws(chr(10), strftime(window_end, '时间:%Y-%m-%d %H:%M:%S.0'),
                 string_agg(format('No:{}商品id:{}浏览量:{}', rank - 1, item_id, cnt), chr(10)
                            ORDER BY rank),
                 '=============') AS report
FROM hot_items_in_topic
GROUP BY window_end
