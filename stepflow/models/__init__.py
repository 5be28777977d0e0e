"""Models of drug sets and step durations, fitted in distributed passes over the data."""
