"""End-to-end jobs that compose operators and write results and reports to output directories."""
