"""Structured Streaming jobs: new questions from the activity feed, labelled as they land."""
