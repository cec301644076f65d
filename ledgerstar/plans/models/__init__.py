"""Estimation, record matching and machine learning models over the star schema."""
