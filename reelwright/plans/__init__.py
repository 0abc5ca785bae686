"""The film catalogue jobs, composed from the generic operators."""
