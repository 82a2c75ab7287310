"""Table I/O: schema definitions, input and output directories, and shared staging storage."""
