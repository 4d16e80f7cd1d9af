SELECT * EXCLUDE (channel) FROM $published_counts WHERE channel = 'power.grid.voltage.queue'
