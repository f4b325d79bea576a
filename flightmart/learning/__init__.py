"""Statistical models of delay and flight time.

Each predictive model has a ``fit`` function that saves it to a new directory and a ``score``
function that loads it, so training and scoring can run in separate jobs.
"""
