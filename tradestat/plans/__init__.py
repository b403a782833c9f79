"""Query plans: reports, analytics, data-quality checks and file jobs."""
