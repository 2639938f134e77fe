"""Readers for trip deliveries, the zone lookup, run reports and the standard tables."""
