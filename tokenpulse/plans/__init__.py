"""Composed jobs: loading landed responses into the lake, refreshing derived tables."""
