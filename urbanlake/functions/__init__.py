"""Column expressions: parsing of times, keys, JSON bodies and numbers.

Everything here builds Catalyst expressions only, so it runs inside whole-stage codegen
with no Python evaluation.
"""
