"""Read input tables and delivered files, and write results to output folders."""
