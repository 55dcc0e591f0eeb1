"""DataFrame-to-DataFrame ticket analytics."""
