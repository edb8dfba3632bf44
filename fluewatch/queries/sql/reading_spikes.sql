-- uses: valid
WITH dated AS (
    SELECT signal_no, ts::DATE AS day, ts, value FROM valid
), medians AS (
    SELECT signal_no, day, list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM dated GROUP BY 1, 2 HAVING count(*) >= 12
), spreads AS (
    SELECT signal_no, day, median_value, list_sort(list(abs(value - median_value)))[(count(*) + 1) // 2] AS mad
    FROM dated JOIN medians USING (signal_no, day) GROUP BY 1, 2, 3
)
SELECT signal_no, ts, value, median_value, mad::DECIMAL(25, 6) AS mad
FROM dated JOIN spreads USING (signal_no, day) WHERE mad > 0 AND value - median_value > 10 * mad
