"""Fitted and iterative statistical models that provide baselines for validating new loads."""
