SELECT * FROM first_events
