"""Structured Streaming jobs: record upserts, edit monitoring and streamed dump extraction."""
