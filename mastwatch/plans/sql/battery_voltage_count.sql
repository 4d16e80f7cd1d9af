SELECT * EXCLUDE (channel) FROM $published_counts WHERE channel = 'total.battery.voltage.queue'
