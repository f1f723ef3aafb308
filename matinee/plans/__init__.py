"""End-to-end batch jobs: each validates its inputs, composes operators and publishes the result."""
