"""Structured Streaming forms of the pipeline and of the stateful jobs."""
