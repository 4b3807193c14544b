"""Structured Streaming versions of the audit over a connection-log stream."""
