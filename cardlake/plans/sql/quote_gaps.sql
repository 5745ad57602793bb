-- runs of missing days strictly between quoted days of each retail normal series
-- (continues the shared prelude, so its first clause starts with a comma)
, days AS (SELECT DISTINCT card_id, store_key, day FROM valid WHERE price_list = 'retail' AND finish = 'normal'),
     prev AS (SELECT *, lag(day) OVER (PARTITION BY card_id, store_key ORDER BY day) AS prev_day FROM days)
SELECT card_id, store_key, prev_day + 1 AS gap_start, day - 1 AS gap_end, CAST(day - prev_day - 1 AS INTEGER) AS days
FROM prev WHERE day - prev_day > 1
