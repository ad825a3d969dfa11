"""The listing pipeline and reports, composed from the operators."""
