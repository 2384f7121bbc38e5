"""Structured Streaming jobs over directories of incoming Parquet files.

Each job processes the available files and returns its stored result. Rerunning it with the same
``output_dir`` resumes from its checkpoint; a ``Pace`` with an interval keeps it running.
No job sets a watermark, because records arrive days late and none may be dropped.
"""
