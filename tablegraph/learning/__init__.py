"""Learned node properties and link prediction, each with an evaluation metric."""
