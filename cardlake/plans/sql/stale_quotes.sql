-- series whose last quoted day is more than 7 days before the feed's last day
-- (continues the shared prelude, so its first clause starts with a comma)
, closes AS (SELECT DISTINCT card_id, store_key, day FROM valid),
     last AS (SELECT card_id, store_key, max(day) AS last_day FROM closes GROUP BY ALL),
     feed AS (SELECT max(day) AS feed_end FROM closes)
SELECT card_id, store_key, last_day, CAST(feed_end - last_day AS INTEGER) AS days_stale
FROM last, feed WHERE feed_end - last_day > 7
