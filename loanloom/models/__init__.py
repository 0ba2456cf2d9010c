"""Fit, evaluate and explain loan default models with MLlib."""
