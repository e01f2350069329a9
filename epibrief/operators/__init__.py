"""Generic, feed-agnostic DataFrame operators."""
