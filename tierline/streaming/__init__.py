"""The layers and monitors as Structured Streaming jobs that resume exactly where they stopped."""
