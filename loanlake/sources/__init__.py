"""Readers and writers for deliveries and loan tables."""
