-- The stored results with their times in UTC.
SELECT * REPLACE (
    make_timestamp(epoch_us(window_start)) AS window_start,
    make_timestamp(epoch_us(window_end)) AS window_end,
    make_timestamp(epoch_us(stored_at)) AS stored_at)
FROM stored_results
