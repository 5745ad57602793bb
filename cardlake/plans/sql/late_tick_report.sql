-- per UTC quote day: ticks, over 1 h and over 24 h late, largest delay in whole seconds
SELECT day, count(*) AS ticks,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(quoted_at) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(quoted_at) > 86400000000) AS late_24h,
       CAST(floor(max(epoch_us(received_at) - epoch_us(quoted_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM checked GROUP BY day
