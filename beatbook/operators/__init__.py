"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, operators accept entries whose time columns are either raw strings or timestamps.
Amounts are returned as exact decimals.
"""
