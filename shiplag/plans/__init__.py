"""End-to-end jobs that read from storage, compose operators and write the results."""
