SELECT seq, channel, body FROM alarm_messages WHERE channel = 'equipment.failed.queue'
