SELECT * EXCLUDE (request_id, role) FROM $default_search WHERE role = 'match'
