"""Spark jobs for auditing model labels on customer comments.

A model scores short customer comments (relevancy, profanity, overall
sentiment and per category/subcategory sentiment).  People sample those
labels, accept or correct them, and the corrections are kept in an
evaluation table.  This package expresses every step of that work as lazy
DataFrame plans over whole tables:

* ``sources``    – fixed-schema readers, validated ingest, stored tables,
                   snapshot change feeds.
* ``functions``  – column expressions (JSON entry parsing, bands, labels,
                   display text, hashing).
* ``operators``  – DataFrame-in/DataFrame-out building blocks (fold,
                   sampling, decisions, upsert, diff, metrics, similarity,
                   recommendations).
* ``plans``      – ready-to-run jobs that read a folder of tables and return
                   a result DataFrame.
* ``streaming``  – Structured Streaming jobs (decision stream, index sync).
"""

__all__ = ["schemas", "session"]
