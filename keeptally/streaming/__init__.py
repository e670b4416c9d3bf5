"""Structured Streaming jobs: counting, state export and resume, logs, alarms, metrics, audit."""
