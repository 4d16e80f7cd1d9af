WITH outgoing AS $results
SELECT seq, message FROM $encoded_results
