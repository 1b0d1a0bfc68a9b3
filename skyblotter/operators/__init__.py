"""DataFrame-to-DataFrame operators of the batch, live and serving layers."""
