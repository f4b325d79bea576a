"""Analyses of airlines, airports, routes and daily operations, as lazy DataFrame plans.

All of them handle data skew by pre-aggregating flights to counts. Windows and joins then run over
days, minutes or distinct values, whose cardinality doesn't grow with a hub's traffic.
"""
