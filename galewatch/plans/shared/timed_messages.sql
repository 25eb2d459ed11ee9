-- Messages that have a location and a valid time.
SELECT * FROM labelled_messages WHERE location IS NOT NULL AND observed_at IS NOT NULL
