"""Load raw reference lists and post files into typed, validated tables."""
