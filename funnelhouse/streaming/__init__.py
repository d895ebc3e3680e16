"""Structured Streaming jobs that incrementally update tables as source files arrive.

Events can arrive months late, so no job uses a watermark or drops late rows. Each job is a
function that takes streams and an output directory and returns a `DataStreamWriter`; the caller
sets the trigger and starts it. A job restarted on the same directory resumes from its checkpoint.
"""
