"""Preparation of text corpora for training language models."""

from hashflow.functions.shipping import by_value

by_value(__name__)  # executors needn't have the library installed
