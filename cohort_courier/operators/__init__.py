"""DataFrame transformations, independent of settings files and delivery logic."""
