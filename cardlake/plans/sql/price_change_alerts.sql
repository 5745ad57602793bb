-- retail normal closes that moved by 20 percent or more since the series' previous quoted day
-- (continues the shared prelude, so its first clause starts with a comma)
, closes AS (
    SELECT card_id, store_key, day, arg_max(price, (quoted_at, tick_id)) AS close
    FROM valid WHERE price_list = 'retail' AND finish = 'normal' GROUP BY ALL
),
prev AS (
    SELECT *, lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close
    FROM closes WINDOW w AS (PARTITION BY card_id, store_key ORDER BY day)
)
SELECT card_id, store_key, day, prev_day, prev_close, close, close / prev_close - 1 AS change_ratio
FROM prev WHERE prev_day IS NOT NULL AND abs(close / prev_close - 1) >= 0.2
