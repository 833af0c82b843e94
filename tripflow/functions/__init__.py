"""Derived columns: locations, ages, units, emit times, distance and speed."""
