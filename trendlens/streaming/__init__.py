"""Structured Streaming jobs and the exact batch evaluation of their micro-batch semantics."""
