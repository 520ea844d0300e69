"""Structured Streaming forms of the jobs: same operators, micro-batch sinks that are safe to replay."""
