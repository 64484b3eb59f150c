"""Reusable DataFrame operators: dimension joins, rankings, positions and quantiles, rules."""
