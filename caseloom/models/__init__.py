"""Training, persistence and scoring of default-risk models."""
