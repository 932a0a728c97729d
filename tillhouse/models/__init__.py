"""The star schema: staging views, dimensions, facts and finance marts."""
