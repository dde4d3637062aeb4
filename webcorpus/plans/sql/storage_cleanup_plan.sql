-- uses: scheduled_objects
SELECT * EXCLUDE (phase) FROM scheduled_objects WHERE phase = 'before'
