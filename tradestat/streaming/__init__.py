"""Structured Streaming jobs over delivered trade files and the corrections feed.

Delivered files land as Parquet files (each with one or more whole files, the
columns of ``trade_text``) in a landing folder; revisions land the same way. Every job
keeps its progress and state in a checkpoint folder, so a stop and restart
neither loses nor repeats a file, and none uses a watermark: late files of
old years are still counted, whatever their age.
"""
