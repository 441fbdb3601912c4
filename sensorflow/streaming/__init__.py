"""Structured Streaming forms of the operators, a replayable ordered source and job runners."""
