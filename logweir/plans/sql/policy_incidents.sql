SELECT * EXCLUDE (origin) FROM merged_alarms WHERE origin = 'policies'
