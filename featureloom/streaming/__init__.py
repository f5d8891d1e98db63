"""Streaming jobs that read from a landing directory and can be stopped and resumed at any point."""
