"""DataFrame-to-DataFrame operators of the surveillance pipeline."""
