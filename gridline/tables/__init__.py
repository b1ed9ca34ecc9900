"""Sinks: catalog tables, partition overwrites, plain paths, views and layer databases."""
