"""Readers and writers for the audit log, its landing feed and report inputs."""
