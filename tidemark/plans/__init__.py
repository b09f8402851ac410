"""Composed nightly jobs: load, transform with a quality gate, train and predict."""
