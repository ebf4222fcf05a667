"""Readers and writers: landed responses, stored state snapshots, published documents."""
