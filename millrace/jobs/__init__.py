"""End-to-end jobs that process their inputs and write the results to a warehouse."""
