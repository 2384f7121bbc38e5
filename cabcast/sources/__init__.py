"""Read input tables and write reports, output tables and intermediate results."""
