-- uses: clicks_by_province
SELECT window_end, province, cnt FROM clicks_by_province WHERE cnt > 0
