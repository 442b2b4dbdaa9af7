"""Readers and writers for dump tables, JSON Lines, workspaces, snapshots and scratch space."""
