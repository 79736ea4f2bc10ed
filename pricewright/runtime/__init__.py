"""Runtime utilities for all jobs: session configuration, shared storage, concurrency and model persistence."""
