"""DataFrame-to-DataFrame transformations for feeds, count tables, text and donations."""
