"""Durable state on the cluster's shared file system: scratch tables, commits and upsert tables."""
