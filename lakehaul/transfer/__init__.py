"""Upload components that perform external I/O: file copying, state persistence and run logging."""
