"""Structured Streaming jobs over file sources.

Each job stores its checkpoint and tables in ``out_dir`` and resumes from the checkpoint when restarted with the same
folder. No job uses a watermark, because late data must never be dropped. Results are therefore independent of
arrival order, batch boundaries and restarts. Use ``sources.tables.read_table`` to read a running job's tables.
"""
