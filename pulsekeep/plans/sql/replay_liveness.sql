WITH {{replayed_history}}
SELECT * EXCLUDE (run) FROM published
