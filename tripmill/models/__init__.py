"""Models trained on clean trips: durations, tariffs, tips, demand and anomalies."""
