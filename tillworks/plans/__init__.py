"""Table dependencies and the batch jobs that load, build and test the tables."""
