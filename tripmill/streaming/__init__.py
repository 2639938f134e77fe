"""Streaming jobs that process files as they arrive. Each can be stopped and resumed at any time."""
