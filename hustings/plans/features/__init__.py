"""The feature table (candidacies with their accounts' post aggregates) and derived reports."""
