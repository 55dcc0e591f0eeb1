"""Jobs and write pipelines over ticket tables."""
