"""DataFrame transformations. They may collect metrics or checkpoint, but write no output."""
