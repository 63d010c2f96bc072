"""Readers and writers for landed API responses, label requests and text exports."""
