-- cheapest and dearest paper store per card, day and latest-quote currency, where two or more stores quote
-- (continues the shared prelude, so its first clause starts with a comma)
, closes AS (
    SELECT card_id, store_key, day, arg_max(price, (quoted_at, tick_id)) AS close,
           arg_max(currency, (quoted_at, tick_id)) AS currency, arg_max(channel, (quoted_at, tick_id)) AS channel
    FROM valid WHERE price_list = 'retail' AND finish = 'normal' GROUP BY card_id, store_key, day
),
groups AS (
    SELECT card_id, day, currency, count(*) AS stores, min(close) AS min_close, max(close) AS max_close
    FROM closes WHERE channel = 'paper' GROUP BY ALL
)
SELECT card_id, day, currency, stores, min_close, max_close, max_close - min_close AS spread,
       max_close / min_close - 1 AS spread_ratio
FROM groups WHERE stores >= 2
