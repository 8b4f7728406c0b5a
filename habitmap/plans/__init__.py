"""End-to-end jobs that compose operators and handle validation, outputs and restarts."""
