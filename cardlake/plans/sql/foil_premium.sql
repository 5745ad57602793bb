-- mean foil over normal retail close per card, over store days quoting both
-- (continues the shared prelude, so its first clause starts with a comma)
, closes AS (
    SELECT card_id, store_key, finish, day, arg_max(price, (quoted_at, tick_id)) AS close
    FROM valid WHERE price_list = 'retail' GROUP BY ALL
),
pairs AS (
    SELECT card_id, store_key, day, max(close) FILTER (WHERE finish = 'foil') AS foil,
           max(close) FILTER (WHERE finish = 'normal') AS normal
    FROM closes GROUP BY ALL
)
SELECT card_id, count(*) AS pairs, avg(foil / normal) AS mean_ratio
FROM pairs WHERE foil IS NOT NULL AND normal IS NOT NULL GROUP BY card_id
