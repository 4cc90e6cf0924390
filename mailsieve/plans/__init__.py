"""End-to-end jobs. Each takes input paths and an output directory, and can be run from the command line."""
