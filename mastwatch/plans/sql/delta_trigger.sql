WITH measured AS (FROM $timed_alarms WHERE isfinite(value))
FROM $delta_firings
