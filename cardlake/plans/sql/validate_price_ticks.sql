-- every unusable tick with the first reason that applies
SELECT tick_id, card_id, store_key, reason FROM checked WHERE reason IS NOT NULL
