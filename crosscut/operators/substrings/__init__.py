"""Operators for finding common substrings.

Texts are compared in full, case-sensitively and by code point. Only ``pairwise``, which takes pairs as input,
compares texts directly. The other searches range-partition suffixes by key, since in sorted order a suffix
shares its longest common prefix with an adjacent suffix (Manber and Myers, *Suffix Arrays*, 1993).

The operators are in ``matches``, ``groups``, ``repeats``, ``support``, ``store`` and ``pairwise``. They build on:

* ``corpus``: numbered texts and lookups by position.
* ``suffixes``, ``keys`` and ``prefixes``: first-pass sort keys, later-pass sort keys, and key comparison.
* ``parcels`` and ``alphabet``: the compact suffix encoding used in the first-pass shuffle.
* ``pieces`` and ``openings``: a smaller encoding for all but the shortest matches, and the short-match search.
* ``blocks``: per-task scans over a range of sorted suffixes.
* ``search`` and ``nearest``: the passes that extend long matches to their full length.
"""
