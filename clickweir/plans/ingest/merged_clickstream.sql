-- uses: stored_clickstream, clickstream_events
SELECT * FROM stored_clickstream
UNION ALL (SELECT * EXCLUDE (seq) FROM clickstream_events EXCEPT SELECT * FROM stored_clickstream)
