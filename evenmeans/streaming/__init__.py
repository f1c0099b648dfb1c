"""Structured Streaming jobs.

Each job stores its checkpoint and output under one directory. Restarting with the same directory
resumes from the checkpoint, and micro-batch processing is idempotent. Without a trigger, a job
processes all available input and then stops.
"""
