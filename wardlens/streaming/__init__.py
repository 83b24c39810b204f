"""Structured Streaming jobs: rate-limit breaches, login lockouts, live hotspots and incident file ingest.

Each job reads its source with a fixed schema and a checkpoint, so a restart
resumes where it stopped, and each has a batch form that gives the same answer.
"""
