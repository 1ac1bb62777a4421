"""Structured Streaming jobs. Every job writes through a checkpoint, so a stop and restart neither
loses nor recounts input; sinks that cannot be transactional tag rows with the micro-batch id."""
