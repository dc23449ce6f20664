"""Scalar column functions and named aggregate measures."""
