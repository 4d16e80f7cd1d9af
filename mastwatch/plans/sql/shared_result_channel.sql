WITH outgoing AS (FROM $published_counts JOIN $jobs USING (channel))
SELECT channel, message FROM $encoded_results
