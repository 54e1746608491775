"""Taxi trips: cleaning, demand by hour and zone, and monthly summaries."""
