"""Joins, windows, quantiles and graph algorithms that remain exact and parallel under data skew."""
