"""Table-level operators: quality checks, profiling, report analytics, protection, warehouse, run log."""
