"""Readers, validated ingest, stored tables and change feeds."""
