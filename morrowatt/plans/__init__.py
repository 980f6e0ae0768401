"""Jobs that read input tables, run operators and models, and write to a workspace."""
