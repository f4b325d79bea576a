"""Graph algorithms on the flight network.

Flights are read once and aggregated into routes. Each algorithm then iterates joins and
aggregations over the routes until convergence, checkpointing its state to the shared directory.
"""
