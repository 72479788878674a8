"""Structured Streaming forms of the stateful jobs.

Each job reads a folder of files as a stream, keeps a checkpoint, and writes its
result so that a stop and restart neither loses nor repeats work.  Event time
uses a watermark of the allowed lateness; a stream with no traffic does not move
its watermark, so live feeds carry a periodic heartbeat event.
"""
