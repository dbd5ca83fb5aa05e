-- Seconds from the newest line of each feed file to its first complete copy.
SELECT l.file_name, count(*) AS lines, max(l.received_at) AS newest_received_at,
       any_value(f.landed_at) AS landed_at,
       (epoch_us(any_value(f.landed_at)) - epoch_us(max(l.received_at))) / 1e6 AS lag_seconds
FROM feed_lines l
LEFT JOIN (SELECT file_name, min(stored_at) AS landed_at FROM feed_files GROUP BY file_name) f USING (file_name)
GROUP BY l.file_name
