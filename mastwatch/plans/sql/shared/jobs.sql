FROM (VALUES ('equipment', 'equipment.failed.queue', 10),
             ('grid', 'power.grid.voltage.queue', 5),
             ('battery', 'total.battery.voltage.queue', 3)) AS jobs(kind, channel, n)
