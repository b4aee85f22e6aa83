"""End-to-end jobs that read state, transform a feed and commit the result."""
