"""Structured Streaming: applying feed batches to raw tables as files arrive."""

__all__ = []
