"""Structured Streaming jobs: continuous upsert, extraction, ledger and counters."""
