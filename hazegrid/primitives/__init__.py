"""Skew-resistant primitives that return exact results and keep tasks balanced on hot keys."""
