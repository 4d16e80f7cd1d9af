WITH arrivals AS (SELECT *, channel AS stream FROM $decoded_messages JOIN $jobs USING (channel) WHERE status = 'ok')
FROM $last_n_watermark
