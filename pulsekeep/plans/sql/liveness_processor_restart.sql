WITH {{streamed_log}}
SELECT * EXCLUDE (run) FROM published
