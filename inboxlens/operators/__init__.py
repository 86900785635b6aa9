"""DataFrame-to-DataFrame operators over the campaign tables."""
