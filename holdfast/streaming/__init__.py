"""Structured Streaming jobs that update tables incrementally as files and changes arrive.

No job uses a watermark, so late data is never dropped. Each job stores its checkpoint and output
under one root directory and resumes from that checkpoint on restart.
"""
