SELECT unnest(['notify', 'store']) AS output_name, * FROM $decoded_results
