SELECT run_id, session_id, model_name, COLUMNS('^(cv|train)_') FROM $measured_runs WHERE run_status = 'FINISHED'
