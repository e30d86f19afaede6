"""Structured Streaming jobs: quote board, price alerts, bar ingest, news
sentiment and the report refresh cycle.

Every job reads landed files as a stream with an explicit schema and keeps
its progress and state in a checkpoint folder, so a stopped job resumes
where it left off.  ``trigger`` defaults to the 60-minute refresh cycle; pass
``{"availableNow": True}`` to process what has landed and stop.
"""
