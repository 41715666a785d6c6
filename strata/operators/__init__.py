"""DataFrame-to-DataFrame building blocks of the layer jobs."""
