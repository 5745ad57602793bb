-- every quote once: rows equal in tick_id are identical copies
SELECT DISTINCT tick_id, card_id, channel, store, price_list, finish, currency, price, quoted_at, received_at
FROM price_ticks
