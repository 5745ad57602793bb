-- the 100 cards with most distinct ticks, ties by card id
SELECT CAST(row_number() OVER (ORDER BY ticks DESC, card_id) AS INTEGER) AS rank, card_id, ticks
FROM (SELECT card_id, count(*) AS ticks FROM dedup GROUP BY card_id)
ORDER BY ticks DESC, card_id LIMIT 100
