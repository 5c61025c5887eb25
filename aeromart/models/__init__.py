"""Satisfaction, fare, delay and demand models, trained and scored on the cluster."""
