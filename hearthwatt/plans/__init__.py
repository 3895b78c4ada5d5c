"""End-to-end jobs that compose operators and models and write the results to output directories."""
