"""Monitoring reports and audits for the loader: providers, runs, dead letters, raw documents and the store."""
