"""Jobs and end-to-end runs built from the operators."""
