"""Activity and workload reports for support groups and agents."""
