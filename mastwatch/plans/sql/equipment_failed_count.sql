SELECT * EXCLUDE (channel) FROM $published_counts WHERE channel = 'equipment.failed.queue'
