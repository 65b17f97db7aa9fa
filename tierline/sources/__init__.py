"""Data sources and storage: API responses, landing files and catalog tables."""
