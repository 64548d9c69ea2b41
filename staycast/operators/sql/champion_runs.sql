-- The best ranked run of each experiment's latest session.
WITH latest AS (FROM $ranked_runs QUALIFY session_id = max(session_id) OVER (PARTITION BY experiment))
SELECT * FROM latest QUALIFY board_rank = min(board_rank) OVER (PARTITION BY experiment)
