"""Readers and writers: stored tables, the bronze lake, manifests, fetching."""
