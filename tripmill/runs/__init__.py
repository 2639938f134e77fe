"""Write, parse, compare and monitor reports of cleaning runs."""
