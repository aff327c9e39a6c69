"""DataFrame operators: series algebra, instruments, forecasting, incidents."""
