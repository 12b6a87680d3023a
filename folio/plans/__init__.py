"""The jobs as lazy plans, their file-based entry points and named queries."""
