"""End-to-end jobs that read tables, compose the operators and write results."""
