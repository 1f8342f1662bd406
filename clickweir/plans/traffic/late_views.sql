-- uses: views_as_arrived
SELECT * FROM views_as_arrived WHERE watermark >= window_end
