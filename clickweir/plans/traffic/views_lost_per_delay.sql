-- uses: views_as_arrived
SELECT delay_s::DOUBLE AS delay_s, count(*) AS views, count(*) FILTER (late) AS dropped,
       count(DISTINCT window_end) FILTER (late) AS hours_affected
FROM (
    SELECT *, watermark + to_seconds(1 - delay_s) >= window_end AS late
    FROM (SELECT *, unnest([0, 1, 60, 600, 3600, 43200]) AS delay_s FROM views_as_arrived)
)
GROUP BY ALL
