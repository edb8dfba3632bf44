-- uses: valid, inlets, signal_catalog
WITH timely AS (
    SELECT * FROM valid WHERE stored_at <= ts + INTERVAL 1 HOUR
)
SELECT device_no, metric, i.signal_no AS inlet_signal, i.ts AS inlet_ts, i.value AS inlet_value,
       o.signal_no AS outlet_signal, o.ts AS outlet_ts, o.value AS outlet_value
FROM (FROM timely JOIN (SELECT DISTINCT signal_no, metric, device_no FROM inlets) USING (signal_no)) i
JOIN (FROM timely JOIN (SELECT DISTINCT signal_no, metric, device_no FROM signal_catalog) USING (signal_no)) o
    USING (device_no, metric)
WHERE o.ts >= i.ts AND o.ts < i.ts + INTERVAL 5 MINUTE
