"""Reports over the star schema. Each reads either a loaded warehouse or the extracts directly."""
