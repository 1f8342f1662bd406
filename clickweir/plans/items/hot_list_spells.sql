-- uses: hot_items_in_store
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
                  IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS enters
    FROM hot_items_in_store
), runs AS (
    SELECT *, max(if(enters, window_end, NULL)) OVER (PARTITION BY item_id ORDER BY window_end)
                  AS first_window_end
    FROM marked
)
SELECT item_id, first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM runs
GROUP BY ALL
