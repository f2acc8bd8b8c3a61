WITH hours AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS trades,
           list_sort(list(epoch_us(sent_at) // 1000 - epoch_ms(trade_time))) AS delays
    FROM topic_trades
    GROUP BY ALL
)
SELECT hour_start, trades,
       delays[ceil(0.50 * trades)::BIGINT] AS p50_ms,
       delays[ceil(0.95 * trades)::BIGINT] AS p95_ms,
       delays[ceil(0.99 * trades)::BIGINT] AS p99_ms,
       delays[trades] AS max_ms, len(list_filter(delays, lambda delay: delay > 10000)) AS over_10s
FROM hours
