"""End-to-end jobs: each reads the study tables from a folder and returns (or writes) results."""
