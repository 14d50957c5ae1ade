"""DataFrame transformations.

Daily operators use one window partition per fund, which is safe because a compacted history has at most one row per
calendar day. Data that can grow without bound is handled by ``long_series``, ``ordering`` or ``skew`` instead.
"""
