"""Structured Streaming jobs that update results incrementally as files land during the close.

No job sets a watermark, so late postings are never dropped. Checkpoints are stored alongside each job's tables, so a
job restarted on the same folder resumes where it stopped without losing or duplicating data.
"""
