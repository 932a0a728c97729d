"""Jobs that build, load, repair and promote the stored tables."""
