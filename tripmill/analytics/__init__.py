"""Reports on the cleaned trips: demand, flows, speeds, revenue and fleet utilization."""
