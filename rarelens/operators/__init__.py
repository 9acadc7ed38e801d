"""Operators that transform DataFrames into DataFrames or small fitted objects, without writing any output tables."""
