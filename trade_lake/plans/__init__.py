"""Batch jobs that load, publish and maintain the warehouse."""
