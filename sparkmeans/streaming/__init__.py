"""Structured Streaming jobs: deduplicated arrivals, online scoring, windowed counts and upserts."""
