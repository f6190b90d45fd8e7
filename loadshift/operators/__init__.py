"""DataFrame transformations that process any number of grid zones at once."""
