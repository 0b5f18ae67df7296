"""Keyed time-series operators, fold assignment and the tree learner."""
