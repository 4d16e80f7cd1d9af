WITH classified AS $classified_messages
SELECT * EXCLUDE (stream, late_seq), stream AS channel FROM $firings
