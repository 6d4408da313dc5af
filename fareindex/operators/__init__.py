"""DataFrame-to-DataFrame operators over fare observations."""
