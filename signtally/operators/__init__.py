"""DataFrame-to-DataFrame transformations. They do not handle paths or write output."""
