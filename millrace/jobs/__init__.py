"""End-to-end jobs that read from sources, process the data and write to targets."""
