"""Dataset-agnostic algorithms shared across jobs."""
