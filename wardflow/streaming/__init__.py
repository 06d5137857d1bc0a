"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and an output folder, and returns the started query. Its tables and checkpoint are
stored in that folder, so restarting it on the same folder resumes where it stopped. Sources may deliver duplicate or
arbitrarily late rows, so no job uses a watermark, which would drop or double-count them.
"""
