"""Report and sync plans composed from the operators."""
