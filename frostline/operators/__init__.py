"""DataFrame-to-DataFrame operators over catalog and observation lines."""
