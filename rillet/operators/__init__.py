"""DataFrame -> DataFrame operators, the same code for batch and streaming input."""
