-- uses: hot_urls
SELECT window_end,
       concat_ws(chr(10), strftime(window_end, '时间:%Y-%m-%d %H:%M:%S.0'),
                 string_agg(concat('No:', rank, ',url:', url, ',浏览量:', cnt), chr(10) ORDER BY rank),
                 '=============') AS report
FROM hot_urls
GROUP BY window_end
