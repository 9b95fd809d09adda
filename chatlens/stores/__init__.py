"""Incrementally updated tables that stay consistent across retries and crashes."""
