"""DataFrame-to-DataFrame operators over sales, tags and tracker output."""
