-- buylist over retail close per card, store and day, normal finish, both lists present
-- (continues the shared prelude, so its first clause starts with a comma)
, closes AS (
    SELECT card_id, store_key, price_list, day, arg_max(price, (quoted_at, tick_id)) AS close
    FROM valid WHERE finish = 'normal' GROUP BY ALL
),
pairs AS (
    SELECT card_id, store_key, day, max(close) FILTER (WHERE price_list = 'retail') AS retail_close,
           max(close) FILTER (WHERE price_list = 'buylist') AS buylist_close
    FROM closes GROUP BY ALL
)
SELECT card_id, store_key, day, retail_close, buylist_close, buylist_close / retail_close AS ratio
FROM pairs WHERE retail_close IS NOT NULL AND buylist_close IS NOT NULL
