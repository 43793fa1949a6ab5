"""Native column expressions (no Python UDFs) for paths, globs, sizes, times, prices and JSON."""
