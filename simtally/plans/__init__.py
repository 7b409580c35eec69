"""Reports and data-quality jobs composed from the operators."""
