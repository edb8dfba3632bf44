-- uses: exceedance_episodes, signal_catalog, feed
SELECT r.signal_no, range_start, range_stop, ts, val, stored_at
FROM (
    SELECT DISTINCT signal_no, episode_start - INTERVAL 1 HOUR AS range_start, episode_end + INTERVAL 1 HOUR AS range_stop
    FROM exceedance_episodes e JOIN signal_catalog s ON s.device_no = e.device_no AND s.metric IN (e.metric, 'gasflow')
) r
LEFT JOIN feed f ON f.signal_no = r.signal_no AND ts >= range_start AND ts < range_stop
