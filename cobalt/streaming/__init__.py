"""Structured Streaming sources and runners that drive queries into durable, restartable sinks."""
