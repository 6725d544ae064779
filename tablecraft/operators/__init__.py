"""Schema-generic DataFrame operators: each takes column names and periods as arguments."""
