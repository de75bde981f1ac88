"""Reading, validating and landing the shop's feeds, and the sinks of the warehouse."""
