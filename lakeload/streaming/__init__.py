"""Streaming loads: report responses arriving as files, loaded per micro-batch."""
