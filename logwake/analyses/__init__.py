"""Access log analyses, each implemented as a DataFrame transformation."""
