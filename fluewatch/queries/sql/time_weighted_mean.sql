-- uses: samples
WITH standing AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY signal_no ORDER BY ts), ts + INTERVAL 1 HOUR) AS stood_until
    FROM samples
), parts AS (
    SELECT signal_no, hour_start, value,
           epoch_us(least(stood_until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS micros
    FROM (SELECT *, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour_start
          FROM standing)
)
SELECT signal_no, hour_start, sum(micros)::BIGINT / 1000000 AS covered_seconds,
       sum(value * micros)::VARCHAR::DOUBLE / sum(micros)::BIGINT AS weighted_mean
FROM parts WHERE micros > 0 GROUP BY 1, 2
