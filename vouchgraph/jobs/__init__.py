"""Jobs invoked by the CLI that read from and write to the given locations."""
