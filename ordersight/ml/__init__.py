"""Fitted stages and evaluation for repeat-purchase classifiers."""
