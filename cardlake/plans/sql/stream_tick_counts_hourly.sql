-- per store key and UTC hour: distinct ticks, distinct cards, ticks without a price
SELECT store_key, to_timestamp(floor(epoch_us(quoted_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS ticks, count(DISTINCT card_id) AS cards, count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM checked GROUP BY ALL
