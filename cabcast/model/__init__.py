"""Training, persistence and scoring for the long-trip classifier."""
