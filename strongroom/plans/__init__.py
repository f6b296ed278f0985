"""The warehouse's batch jobs, with one package per workload type."""
