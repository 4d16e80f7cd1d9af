WITH proposals AS (SELECT *, 0 AS stream, event_time AS proposal FROM $timed_alarms WHERE isfinite(value)),
measured AS (FROM $classified WHERE status <> 'too_late')
FROM $delta_firings
