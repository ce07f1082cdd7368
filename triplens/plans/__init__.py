"""End-to-end jobs that read, transform and write: loads, appends, validation, reports."""
