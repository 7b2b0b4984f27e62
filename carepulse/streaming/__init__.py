"""Jobs that read the change log and campaign deliveries as Structured Streaming sources."""
