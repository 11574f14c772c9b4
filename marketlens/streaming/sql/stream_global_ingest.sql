SELECT * EXCLUDE (response_id) FROM $_global_responses
