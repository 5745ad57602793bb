-- open/high/low/close per card, store, price list, finish and UTC day over valid quotes
SELECT card_id, store_key, price_list, finish, day,
       arg_min(price, (quoted_at, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (quoted_at, tick_id)) AS close, count(*) AS quotes
FROM valid GROUP BY ALL
