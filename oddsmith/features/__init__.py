"""The 53 per-market features, computed for all markets at once.

Functions that take ``cutoffs`` return one row per market when it is None. Given a DataFrame of
distinct (market_id, day) rows, they return one point-in-time row per cutoff instead, using input up
to and including that UTC day. In both cases, markets or cutoffs with no input are omitted.
"""
